import hashlib
import json
import random
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, corpus
from tests.support import count_in_plan
from yearmark.llm import jobs, workers
from yearmark.llm.bpe import BytePairCodec
from yearmark.llm.tables import read_documents

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1f",
    "\x85",
    "\u180e",
    "\u3000",
    "\u0301",
    "'s",
    "'LL",
    "aaa",
    "The",
]
TEXT_FRAGMENTS += ["ΑΣ", "İ", "ß", "Ǆ", "É", "µ", "½"]
TEXT_FRAGMENTS += [
    "12",
    "!?",
    "語",
    "🙂",
    "\u1100\u1161",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
TOKENIZER_EDGE_CASES = [
    (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=12))) for n in range(400)
]
TOKENIZER_EDGE_CASES += [
    (
        400,
        " ".join(
            f"{word}{mark}"
            for word in ("", "It", "s", "Éß", "a1")
            for mark in string.punctuation
        ),
    )
]
# Identical adjacent symbols cause overlapping merges, which leave many stale entries in the merge queue.
TOKENIZER_EDGE_CASES += [
    (
        401,
        " ".join(
            part * n for part in ("a", "ha", "the", "!", "?!") for n in range(1, 40)
        ),
    )
]


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text_match_tokenizers_library(spark, name):
    path = jobs.resolve_tokenizer_path(name)
    codec = BytePairCodec.from_file(path)
    tokenizer = Tokenizer.from_file(path)
    rows = codec.round_trip(
        corpus(spark, EDGE_CASE_ROWS + TOKENIZER_EDGE_CASES)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS + TOKENIZER_EDGE_CASES)
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (unpack_ids(row.token_ids), row.n_tokens) == (ids, len(ids))
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark):
    codec = BytePairCodec.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    encoded_df = codec.encode(corpus(spark, TOKENIZER_EDGE_CASES).coalesce(1))
    assert all(row.decoded == row.text for row in codec.decode(encoded_df).collect())
    edge_case_df = corpus(
        spark, [(None,), (b"",), (b"\xff" * 4 + bytes(4),)], "ids binary"
    ).coalesce(1)
    assert [row.decoded for row in codec.decode(edge_case_df, "ids").collect()] == [
        "",
        "",
        "!",
    ]
    assert codec.round_trip(corpus(spark, [])).collect() == []


def test_encoding_digests_match_reference_with_single_python_udf(spark, folders):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.BPE_TOKENIZER))
    texts = dict(
        read_documents(spark, folders["sf0.001"]).select("doc_id", "text").collect()
    )
    digests_df = jobs.encoding_digests(spark, folders["sf0.001"])
    assert (
        count_in_plan("ArrowEvalPython", digests_df)
        == count_in_plan(r"apply\(", digests_df)
        == 1
    )
    for row in digests_df.collect():
        ids = tokenizer.encode(texts.pop(row.doc_id), add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert (
            row.decoded_sha256
            == hashlib.sha256(tokenizer.decode(ids, False).encode()).hexdigest()
        )
    assert not texts


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        BytePairCodec.from_file(
            jobs.resolve_tokenizer_path(jobs.BPE_TOKENIZER)
        ).definition
    )
    with pytest.raises(ValueError, match="byte_fallback"):
        BytePairCodec(
            json.dumps(config | {"model": config["model"] | {"byte_fallback": True}})
        )


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(workers, "MEMO_ENTRIES", 3)
    cache = workers.Memo(len)
    assert [cache["a" * n] for n in range(100)] == list(range(100))
    assert len(cache) <= 3 and max(map(len, cache)) <= workers.MEMO_KEY_LENGTH
