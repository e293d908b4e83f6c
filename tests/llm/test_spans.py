from liveboard.llm.spans import CandidateSpans, verify_candidates, merge_spans
from liveboard.sources.scratch import keeping
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import documents
from tests.support import to_multiset


def spans(spark, *rows):
    return create_small_table(spark, rows, "doc_id long, start int, stop int")


def test_merges_overlapping_and_adjacent_spans(spark):
    nested = [(1, 0, 9), (1, 2, 3), (1, 0, 9), (1, 0, 4)]
    adjacent = [(1, 9, 12)]
    merged_df = merge_spans(spans(spark, *nested, *adjacent, (1, 13, 14), (2, 5, 13)))
    assert to_multiset(merged_df) == {(1, 0, 12): 1, (1, 13, 14): 1, (2, 5, 13): 1}


def test_verifies_each_candidate_set_separately_with_one_document_scan(spark):
    def make_candidates(word, *span_rows):
        return CandidateSpans(
            spans(spark, *span_rows), lambda df: df.filter(df["text"] == word)
        )

    candidate_sets = [
        make_candidates("été", (1, 0, 5), (1, 6, 9)),
        make_candidates("two", (1, 0, 5), (2, 4, 7), (3, 0, 1)),
        make_candidates("one"),
    ]
    with keeping(spark) as materialize:
        docs_df = materialize(
            documents(spark, [(1, "été two"), (2, "one two"), (3, None)])
        )
        tracked_dfs = []

        def materialize_spy(df):
            tracked_dfs.append(df)
            return materialize(df)

        assert to_multiset(
            materialize_spy(verify_candidates(docs_df, candidate_sets, materialize_spy))
        ) == {(1, 0, 5): 1, (2, 4, 7): 1}
        assert (
            sum(docs_df.inputFiles()[0] in df.inputFiles() for df in tracked_dfs) == 1
        )
