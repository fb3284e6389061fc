import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.samples import EDGE_CASE_ROWS, corpus
from yearmark.llm import jobs
from yearmark.llm.tables import read_documents
from yearmark.llm.word_pieces import PieceCounter, count_tokens, read_word_pieces

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def count_greedy_pieces(
    word: str, vocabulary: set[str], prefix: str = ""
) -> int | None:
    if not word:
        return 0
    match_length = max(
        (n for n in range(1, len(word) + 1) if prefix + word[:n] in vocabulary),
        default=0,
    )
    suffix_count = (
        count_greedy_pieces(word[match_length:], vocabulary, "##")
        if match_length
        else None
    )
    return None if suffix_count is None else 1 + suffix_count


def build_reference_tokenizer(vocabulary: list[str]) -> Tokenizer:
    id_by_piece = {
        piece: token_id for token_id, piece in enumerate([*vocabulary, "[UNK]"])
    }
    tokenizer = Tokenizer(
        models.WordPiece(id_by_piece, max_input_chars_per_word=10_000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@settings(deadline=None, max_examples=500)
@given(st.sets(PIECES, min_size=4, max_size=25), st.lists(st.text("abc", max_size=12)))
def test_piece_counter_matches_greedy_reference(vocabulary, words):
    counter = PieceCounter(vocabulary)
    assert [counter.count(word) for word in words] == [
        count_greedy_pieces(word, vocabulary) for word in words
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    vocabulary = ["twice", "the", "sa", "##m", "##me", "x", "##xx", "##x", ","]
    counts_df = count_tokens(
        corpus(spark, [*EDGE_CASE_ROWS, (7, "same,same samba")]), vocabulary, lower=True
    )
    counts = [(row.n_words, row.n_tokens, row.n_unknown) for row in counts_df.collect()]
    assert counts[:5] == [(0, 0, 0)] * 3 + [(3, 4, 0)] * 2
    assert counts[-3:] == [(70_000,) * 3, (1, 150_001, 0), (4, 6, 1)]
    assert count_tokens(corpus(spark, []), []).collect() == []


def test_token_counts_job_matches_tokenizers_library(spark, folders):
    tokenizer = build_reference_tokenizer(
        read_word_pieces(jobs.resolve_tokenizer_path(jobs.PIECE_VOCABULARY))
    )
    texts = dict(
        read_documents(spark, folders["sf0.001"]).select("doc_id", "text").collect()
    )
    counts = dict(
        jobs.token_counts(spark, folders["sf0.001"])
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert counts == {
        doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()
    }


def test_reads_vocabulary_from_text_and_tokenizer_files(tmp_path):
    (tmp_path / "pieces.txt").write_text("a\n##b\n[UNK]\n")
    build_reference_tokenizer(["a", "##b"]).save(str(tmp_path / "pieces.json"))
    for name in "pieces.txt", "pieces.json":
        assert read_word_pieces(f"{tmp_path}/{name}") == ["a", "##b", "[UNK]"]
    with pytest.raises(ValueError, match="continuing pieces"):
        read_word_pieces(jobs.resolve_tokenizer_path(jobs.BPE_TOKENIZER))
