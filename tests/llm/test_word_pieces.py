import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import WordPiece

from liveboard.llm.encoding import resolve_vocabulary_path
from liveboard.llm.queries import WORD_PIECES, token_counts
from liveboard.llm.word_pieces import (
    Vocabulary,
    _build_automaton,
    _count_pieces,
    count_tokens,
    load_vocabulary,
)
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import to_multiset, get_executed_plan

PIECES = st.sets(st.text("abé", max_size=4), max_size=14)


def greedy_count(word: str, vocabulary: Vocabulary) -> int:
    count, pieces = 0, vocabulary.opening
    while word:
        match_len = max(
            (len(piece) for piece in pieces if word.startswith(piece)), default=0
        )
        if not match_len:
            return 0
        word, count, pieces = word[match_len:], count + 1, vocabulary.continuing
    return count


@settings(deadline=None, max_examples=500)
@given(PIECES, PIECES, st.sets(st.sampled_from("abé")), st.text("abé", max_size=14))
def test_automaton_count_matches_greedy_longest_match(
    initial_pieces, continuation_pieces, letters, word
):
    vocabulary = Vocabulary(initial_pieces | letters, continuation_pieces | letters)
    assert _count_pieces(word, _build_automaton(vocabulary)) == greedy_count(
        word, vocabulary
    )


def test_counts_tokens_in_edge_case_rows(spark, tmp_path):
    vocab_path = tmp_path / "vocab.txt"
    vocab_path.write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n##a\n")
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, " abcdz\tabcz  a "),
        (None, "a" * 200_000),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, rows[3]]))
    counts_df = count_tokens(
        docs_df.withColumn("n_words", F.lit("")), load_vocabulary(vocab_path)
    )
    assert to_multiset(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown") == {
        **{(doc_id, 0, 0, 0): 1 for doc_id in range(3)},
        (3, 3, 6, 1): 2,
        (None, 1, 200_000, 0): 1,
    }
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("run(") == 1
    )
    assert count_tokens(docs_df.limit(0), load_vocabulary(vocab_path)).collect() == []


def test_token_counts_match_reference_word_piece_tokenizer(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    initial_pieces, continuation_pieces = load_vocabulary(
        resolve_vocabulary_path(WORD_PIECES)
    )
    pieces = [
        "[UNK]",
        *initial_pieces,
        *(f"\t{piece}" for piece in continuation_pieces),
    ]
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        continuing_subword_prefix="\t",
        max_input_chars_per_word=10_000,
    )
    expected = {}
    for doc_id, text in to_multiset(
        pq.read_table(source_dir / "documents.parquet"), "doc_id", "text"
    ):
        words = text.encode().split()
        token_ids = [
            token.id for word in words for token in model.tokenize(word.decode())
        ]
        expected[doc_id, len(words), len(token_ids), token_ids.count(0)] = 1
    assert to_multiset(token_counts(spark, str(source_dir))) == expected
