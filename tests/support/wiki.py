"""Hand-built wiki test datasets. All names, edits and malformed values are synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from electorate.functions.instants import epoch_seconds
from electorate.sources.extract import EditLog
from electorate.sources.schemas import EXTRACT_KEYS, RAW_SCHEMAS

AS_OF = datetime(2024, 3, 1, 5, 42)
SECOND = timedelta(seconds=1)
ONE_DAY = timedelta(days=1)

RECENT_CUTOFF = datetime(2023, 3, 2, 5, 42)
TENURE_CUTOFF = datetime(2024, 1, 1, 5, 42)
FIRST_EDIT_TIME = datetime(2004, 5, 6, 7, 8, 9)
OLD_EDIT_TIME = datetime(2010, 6, 1)
RECENT_EDIT_TIME = datetime(2024, 2, 1)

ARTICLE, TALK, MISSING = 1, 2, 99

EDGE_CASE_NAMES = (
    "Jürgen",
    "NA",
    "null",
    "0042",
    'A "q" b',
    '"quoted"',
    '"',
    "back\\slash\\",
    " padded ",
    "tab\tinside",
    "line\nbreak",
    "return\r\nbreak\r",
    "#hash",
    "e\u0301\u2028名",
    "",
)
MALFORMED_TIMESTAMPS = (
    "20230231120000",
    "20200607250000",
    " 0140607101112",
    "201107",
    "00000000000000",
)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def to_packed_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.year:04d}{timestamp:%m%d%H%M%S}"


def arrow_table(table_name: str, records: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``records`` using the input table's raw schema."""
    columns = (column.split() for column in RAW_SCHEMAS[table_name].split(","))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def raw_table(spark: SparkSession, table_name: str, records: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, records), RAW_SCHEMAS[table_name]
    )


class Wiki:
    """Test data builder for all input tables. Account ``n`` maps to actor ``100 + n``."""

    def __init__(self) -> None:
        self.tables: dict[str, list[tuple]] = defaultdict(list)
        self.tables["wiki_pages"] += [(ARTICLE, 0), (TALK, 1)]

    def account(
        self,
        user_id,
        edit_count,
        *edits,
        registration="20100101000000",
        name=None,
        groups=(),
    ) -> None:
        """Add an account and its ``edits``, each given as ``(count, page_id, timestamp)``."""
        name = f"u{user_id}" if name is None else name
        self.tables["accounts"].append((user_id, name, edit_count, registration))
        self.tables["actors"].append((100 + user_id, user_id))
        self.tables["memberships"] += [(user_id, group) for group in groups]
        self.edit(100 + user_id, *edits)

    def edit(self, actor_id: int, *edits: tuple[int, int, datetime]) -> None:
        revisions = self.tables["revisions"]
        for count, page_id, timestamp in edits:
            revisions += [
                (len(revisions) + n, page_id, actor_id, to_packed_timestamp(timestamp))
                for n in range(count)
            ]

    def frame(self, spark: SparkSession, table_name: str) -> DataFrame:
        return raw_table(spark, table_name, self.tables[table_name])

    def log(self, spark: SparkSession) -> EditLog:
        return EditLog.from_raw(
            **{table_name: self.frame(spark, table_name) for table_name in EXTRACT_KEYS}
        )

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(exist_ok=True)
        for table_name in RAW_SCHEMAS:
            pq.write_table(
                arrow_table(table_name, self.tables[table_name]),
                output_dir / f"{table_name}.parquet",
            )
        return str(output_dir)


def make_boundary_wiki() -> Wiki:
    """Build accounts at and around each eligibility threshold.

    At ``AS_OF``, the cohort contains accounts 1, 4, 6, 9 and 10.
    """
    wiki = Wiki()

    def old_edits(count: int) -> tuple:
        return count, ARTICLE, OLD_EDIT_TIME

    def recent_edits(count: int) -> tuple:
        return count, ARTICLE, RECENT_EDIT_TIME

    wiki.account(
        1, 200, old_edits(150), recent_edits(50), registration="20051222010203"
    )
    wiki.account(2, 500, old_edits(149), recent_edits(50), (300, TALK, OLD_EDIT_TIME))
    wiki.account(3, 500, old_edits(300), (1, ARTICLE, RECENT_CUTOFF), recent_edits(49))
    wiki.account(
        4,
        201,
        old_edits(151),
        (1, ARTICLE, RECENT_CUTOFF + SECOND),
        recent_edits(49),
        groups=["sysop"],
    )
    wiki.account(5, 900, old_edits(500), recent_edits(400), groups=["bot", "sysop"])
    wiki.account(
        6,
        204,
        (1, TALK, TENURE_CUTOFF),
        recent_edits(203),
        registration="20231231000000",
    )
    wiki.account(
        7,
        204,
        (1, TALK, TENURE_CUTOFF + SECOND),
        recent_edits(203),
        registration="20231231000000",
    )
    wiki.account(8, 199, old_edits(200), recent_edits(100))
    wiki.account(
        9,
        405,
        (1, MISSING, FIRST_EDIT_TIME),
        old_edits(146),
        recent_edits(60),
        registration=None,
    )
    wiki.account(
        10, 250, old_edits(150), recent_edits(49), (1, ARTICLE, AS_OF + SECOND)
    )
    wiki.account(11, 300)
    wiki.tables["actors"].append((999, None))
    wiki.edit(999, old_edits(300), recent_edits(300))
    return wiki


def make_edge_case_wiki(seed: int = 0) -> Wiki:
    """Extend the boundary wiki with malformed data and accounts with edits near each cutoff."""
    rng = random.Random(seed)
    wiki = make_boundary_wiki()
    tables = wiki.tables
    tables["wiki_pages"] += [(3, 0), (4, 6), (5, 14), (-7, 0), (2**40, 0)]
    page_ids = [page_id for page_id, _ in tables["wiki_pages"]] + [
        ARTICLE,
        ARTICLE,
        MISSING,
    ]

    for index, name in enumerate(EDGE_CASE_NAMES * 2):
        user_id = {0: -20, 1: 2**45}.get(index, 20 + index)
        edit_batches = [
            (
                rng.choice([1, 1, 2, 25, 49, 50]),
                rng.choice(page_ids),
                _random_boundary_time(rng),
            )
            for _ in range(rng.randint(10, 50))
        ]
        wiki.account(
            user_id,
            rng.choice(
                [None, 199, 200, 256, 511, 512, 700, 700, 3_000, 70_000, 10**12]
            ),
            *edit_batches[3:],
            registration=rng.choice(
                [
                    None,
                    "",
                    "20050101000000",
                    to_packed_timestamp(_random_boundary_time(rng)),
                ]
            ),
            name=name,
            groups=rng.choice(
                [[], [], ["Bot"], ["bot "], ["sysop"], ["bot", "bot", "sysop"]]
            ),
        )
        tables["actors"].append((500 + index, user_id))
        wiki.edit(500 + index, *edit_batches[:3])
    for index, registration in enumerate(MALFORMED_TIMESTAMPS):
        wiki.account(
            70 + index, 300, (index, TALK, OLD_EDIT_TIME), registration=registration
        )
    for user_id, registration in {76: "01400607101112", 77: "99991231235959"}.items():
        wiki.account(
            user_id,
            300,
            (150, ARTICLE, OLD_EDIT_TIME),
            (50, 3, RECENT_EDIT_TIME),
            registration=registration,
        )
    tables["actors"].append((998, 12_345))
    wiki.edit(998, (250, ARTICLE, RECENT_CUTOFF + ONE_DAY))
    wiki.edit(997, (250, ARTICLE, RECENT_CUTOFF + ONE_DAY))
    tables["memberships"] += [
        (None, "bot"),
        (None, "bot"),
        (54_321, "bot"),
        (None, "ghosts"),
    ]

    rev_ids = rng.sample(range(-1_000, 2**34), len(tables["revisions"]))
    tables["revisions"] = [
        (rev_id, *row[1:]) for rev_id, row in zip(rev_ids, tables["revisions"])
    ]
    _add_feeds(wiki, page_ids, rng)
    _add_member_with_deleted_page(wiki)
    _add_dumps(wiki, rng)
    _add_series(wiki, rng)
    for records in tables.values():
        rng.shuffle(records)
    _add_votes(wiki, rng)
    _add_change_logs(wiki, page_ids, rng)
    return wiki


def _random_boundary_time(chance: random.Random) -> datetime:
    """Return a timestamp near a month boundary, biased toward midnight and the daily run time."""
    year, month = divmod(chance.randint(2020 * 12, 2024 * 12 + 2), 12)
    day = datetime(year, month + 1, 1) + chance.randint(-3, 1) * ONE_DAY
    return day + chance.choice([0, 20_519, 20_520, 20_521, 43_200, 86_399]) * SECOND


def _random_logged_at(chance: random.Random) -> datetime:
    run_offset = timedelta(seconds=chance.choice([-1, 0, 0, 0.001, 1, 3_600]))
    return AS_OF + chance.randint(0, 32) * ONE_DAY + run_offset


def _add_feeds(wiki: Wiki, page_ids: list[int], chance: random.Random) -> None:
    actor_ids = [actor_id for actor_id, _ in wiki.tables["actors"]]
    redelivered = chance.sample(wiki.tables["revisions"], 60)
    revision_events = [(*row, _random_logged_at(chance)) for row in redelivered[:20]]
    for rev_id in [row[0] for row in redelivered[20:]] + list(
        range(2**35, 2**35 + 1_500)
    ):
        page_id, actor_id = chance.choice([*page_ids, 77, None]), chance.choice(
            [*actor_ids, None]
        )
        invalid_timestamp = chance.choice(
            [None, "", b"\xff" * 14, *MALFORMED_TIMESTAMPS]
        )
        timestamp = to_packed_timestamp(
            chance.choice([_random_boundary_time, _random_logged_at])(chance)
        )
        timestamp = invalid_timestamp if chance.random() < 0.1 else timestamp
        revision_events.append(
            (rev_id, page_id, actor_id, timestamp, _random_logged_at(chance))
        )
    page_events = [
        (
            event_id,
            chance.choice([*page_ids[1:7], 77, 78]),
            chance.choice([0, 0, 1, None]),
        )
        + (_random_logged_at(chance),)
        for event_id in range(40)
    ]
    wiki.tables["revision_feed"] = revision_events + chance.sample(revision_events, 200)
    wiki.tables["page_feed"] = page_events + chance.sample(page_events, 10)


def _add_member_with_deleted_page(wiki: Wiki) -> None:
    """Add a cohort member and a feed event that deletes the only page they edited."""
    wiki.account(80, 200, (150, 80, OLD_EDIT_TIME), (50, 80, RECENT_EDIT_TIME))
    wiki.tables["wiki_pages"].append((80, 0))
    wiki.tables["page_feed"].append((80, 80, None, AS_OF + ONE_DAY))


def _add_dumps(wiki: Wiki, chance: random.Random) -> None:
    timestamps = [epoch_seconds(_random_boundary_time(chance)) for _ in range(5)]
    filenames = {f"result_{timestamp}.tsv" for timestamp in timestamps} | {
        f"result_{timestamps[0]}.25.tsv"
    }
    malformed_lines = [
        "",
        "0\t1\tshort",
        "0\t1\ta\tn/a\t\t1\t1",
        "0\t1\ta\t1\t\t1\t1\t",
    ]
    malformed_lines += [
        " 0\t1\ta\t1\t\t1\t1",
        f"0\t{'9' * 19}\ta\t1\t\t1\t1",
        "0\t1\ta\t1\t.0\t1\t1",
    ]
    malformed_lines += ["0\t1\ta\t1\t20230231120000\t1\t1", "0\t\u0661\ta\t1\t\t1\t1"]
    malformed_lines += ["0\t1\ta\t1\t\t1\t1\u2028"]
    records = [("result_1650000000.tsv", 1, "nothing good in this dump")]
    for filename in [*sorted(filenames), "result_123.tsv", "result_1650000000.tsv.bak"]:
        lines = chance.sample(malformed_lines, 5)
        for user_id in chance.choices(range(1, 55), k=60):
            fields = [
                0,
                user_id,
                chance.choice(
                    ["same"] * 9 + ['"same"', '"a ""b"""', '"', 'x""y', "NA", ""]
                ),
                chance.choice([7, 200, 10**18 - 1]),
                chance.choice(["", "20050101000000.0", "20100101000000"]),
                chance.randint(50, 60),
                chance.randint(200, 300),
            ]
            lines.append("\t".join(map(str, fields)))
        chance.shuffle(lines)
        records += [(filename, 3 * index, line) for index, line in enumerate(lines)]
    wiki.tables["snapshot_lines"] = records + chance.sample(records, 20)


def _add_series(wiki: Wiki, chance: random.Random) -> None:
    days = [AS_OF + chance.randint(-70, 3) * ONE_DAY for _ in range(60)]
    lines = [
        "",
        *(f'{day:%Y/%m/%d},{chance.randint(0, 20):02d},"grtv"' for day in days),
    ]
    lines += [
        '2024/02/30,5,"grtv"',
        ' 2024/01/05,5,"grtv"',
        '2024/01/05,,"grtv"',
        "2024/01/05,5",
    ]
    lines += [
        '2024/03/01,5,"GRTV"',
        '2024/03/01,0,"grtv"',
        '2024/01/06,5,""',
        "",
        "<!-- note -->",
    ]
    lines += ['2024/01/07,5,"a,b"', '2024/01/08,5,"grtv"\u2028']
    wiki.tables["series_lines"] = [
        (7 * index - 3, line) for index, line in enumerate(lines)
    ]


def _add_votes(wiki: Wiki, chance: random.Random) -> None:
    user_ids = [None, 54_321, *(account[0] for account in wiki.tables["accounts"])]
    start_times = [AS_OF, AS_OF, *(_random_change_time(chance) for _ in range(25))]
    choices = ["support", "oppose", "Support", "oppose ", "", None]
    ballots = [
        (
            ballot_id,
            chance.randint(-1, 24),
            chance.choice(user_ids),
            chance.choice(choices),
        )
        for ballot_id in chance.sample(range(-100, 5_000), 900)
    ]
    wiki.tables["votes"] = list(enumerate(start_times))
    wiki.tables["ballots"] = ballots + chance.sample(ballots, 50)


def _add_change_logs(wiki: Wiki, page_ids: list[int], chance: random.Random) -> None:
    user_ids = [None, 54_321, *(account[0] for account in wiki.tables["accounts"])]
    timestamps = [AS_OF + SECOND, *(_random_change_time(chance) for _ in range(25))]
    page_changes = [
        (
            log_id,
            chance.choice(page_ids),
            *chance.choices([0, 0, 1, None], k=2),
            chance.choice(timestamps),
        )
        for log_id in range(60)
    ]
    membership_changes = [
        (
            log_id,
            chance.choice(user_ids),
            chance.choice(["bot", "bot", "Bot"]),
            chance.random() < 0.6,
        )
        + (chance.choice(timestamps),)
        for log_id in range(120)
    ]
    wiki.tables["page_log"] = page_changes + chance.sample(page_changes, 10)
    wiki.tables["membership_log"] = membership_changes + chance.sample(
        membership_changes, 10
    )


def _random_change_time(chance: random.Random) -> datetime:
    return _random_boundary_time(chance) + chance.choice([0, 0, 0.5]) * SECOND
