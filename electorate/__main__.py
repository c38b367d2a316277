"""Entry point for ``python -m electorate`` and for ``spark-submit``."""

from electorate.cli import main

if __name__ == "__main__":
    main()
