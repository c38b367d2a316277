from collections import Counter

import corpus_pipeline
from electorate.session import materialize
from electorate.sources.extract import table_path
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents, random_prose, table
from tests.support.results import collect_sorted, values


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [(n, random_prose(n, 100), "large") for n in range(40)]
    rows += [
        (40, random_prose(0, 100), "large"),
        (41, "too short", None),
        (42, None, None),
    ]
    # The password is fake test data.
    rows += [(43, f"{random_prose(43, 100)} password=hunter22", None)] * 2
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, filtered, deduplicated, redacted, mixed, pieces = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert values(filtered, "doc_id") == [*range(41), 43, 43]
    assert values(deduplicated, "doc_id") == [*range(40), 43]
    assert collect_sorted(redacted)[:-1] == collect_sorted(deduplicated)[:-1]
    assert collect_sorted(redacted)[-1][1].endswith(" password=[REDACTED]")
    copy_counts = Counter(values(mixed, "doc_id"))
    assert copy_counts[43] == 3 and copy_counts.total() == 41
    assert Counter(values(pieces.filter("start = 0"), "doc_id")) == copy_counts


def test_empty_input(spark, output_dir):
    make_documents(spark, []).write.parquet(table_path(output_dir, "documents"))
    assert corpus_pipeline.run(spark, output_dir).isEmpty()
