import pytest

from liveboard.llm.lookups import (
    BROADCAST_ROWS_CONF,
    join_by_id,
    split_by_bloom_filter,
    exclude_documents,
)
from tests.llm.corpus import CLASHING_COLUMNS, documents, with_clashing_columns
from tests.support import to_multiset, get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "most_rows, sifted", [(100, False), (99, True), (4, True), (3, False)]
)
def test_all_join_strategies_match_plain_join(spark, configure, how, most_rows, sifted):
    configure(
        {BROADCAST_ROWS_CONF: most_rows, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rows = [(doc_id, f"text {doc_id}") for doc_id in [*range(-200, 200), 0, None]]
    docs = documents(spark, rows).selectExpr("int(doc_id) AS doc_id", "text")
    lookup = spark.range(-60, 240, 3).selectExpr(
        "id AS doc_id", "nullif(id, 3) AS value"
    )
    joined = join_by_id(docs, lookup, how)
    assert ("bit_or" in get_executed_plan(joined)) == sifted
    assert to_multiset(joined) == to_multiset(docs.join(lookup, "doc_id", how))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs = spark.range(50_000).toDF("doc_id")
    candidates, non_matches = split_by_bloom_filter(
        docs, docs.filter("doc_id % 10 = 0"), cells=1250
    )
    assert candidates.filter("doc_id % 10 = 0").count() == 5000
    assert candidates.count() + non_matches.count() == 50_000
    assert non_matches.count() > 0.98 * 45_000


@pytest.mark.parametrize("unwanted", [0, 3])
def test_exclude_documents_preserves_all_columns(spark, configure, unwanted):
    configure({BROADCAST_ROWS_CONF: 1})
    texts = ["a", None, "", "b", None]
    docs = with_clashing_columns(documents(spark, texts))
    filtered_docs = exclude_documents(docs, spark.range(unwanted).toDF("doc_id"))
    assert filtered_docs.dtypes == docs.dtypes
    assert to_multiset(filtered_docs) == {
        (doc_id, texts[doc_id], *CLASHING_COLUMNS): 1 for doc_id in range(unwanted, 5)
    }
