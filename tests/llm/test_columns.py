"""Operators that keep whole rows, on columns with odd names."""

import pytest

from tablewright.llm import decontaminate, language, mixing, near_duplicates, sharding

# Texts made up for the test.
WORDS = "one small river runs behind the old mill and feeds a garden where nobody has planted anything for years".split()
ROWS = [(k, " ".join(WORDS[k:] + WORDS[:k]) + f" {k}", "en", "web", 1, "x", "y") for k in range(8)]
SCHEMA = "doc_id long, text string, lang string, source string, `meta.lang` int, `a``b` string, doc string"


@pytest.mark.parametrize("stage", ["language", "near", "benchmark", "mix", "shard"])
def test_dotted_names_and_empty_tables(spark, stage):
    benchmark = spark.createDataFrame([("b", "nothing of this kind")], "item_id string, text string")
    run = {
        "language": language.keep_identified,
        "near": near_duplicates.keep_one_of_each,
        "benchmark": lambda docs: decontaminate.remove_contaminated(docs, benchmark),
        "mix": mixing.mixed_documents,
        "shard": sharding.with_shards,
    }[stage]
    for rows in (ROWS, []):
        docs = spark.createDataFrame(rows, SCHEMA)
        kept = run(docs)
        assert kept.columns == docs.columns + ["shard"] * (stage == "shard")
        assert {tuple(r)[:7] for r in kept.collect()} <= set(rows)
        assert stage == "mix" or kept.count() == len(rows)


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language.keep_identified(docs).count() == 2
