"""Corpus jobs. Each applies one operator to a full table in `input_dir` and reports results for every row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.llm.bpe import BytePairCodec
from yearmark.llm.byte_tokens import add_token_ids
from yearmark.llm.chat import TokenBudget, format_windows
from yearmark.llm.chat_template import compute_round_trip_digests
from yearmark.llm.credentials import RULES, find_credentials
from yearmark.llm.digests import EMPTY_SHA256, id_digests, joined_digests
from yearmark.llm.fingerprints import add_fingerprints, compare_texts
from yearmark.llm.impact_search import ImpactIndex, quantize_vector
from yearmark.llm.jaccard import Similarity, near_duplicate_classes
from yearmark.llm.language import fit_languages
from yearmark.llm.mixing import round_robin_weights, plan_mix
from yearmark.llm.neighbours import with_next_text
from yearmark.llm.packing import Packing, assemble_sequences
from yearmark.llm.prefix_trie import PrefixTrie, build_prefix_trie
from yearmark.llm.repair import RepairResult, repair_conversations
from yearmark.llm.tables import read_corpus_table, read_documents
from yearmark.llm.toxicity import ToxicityModel, fit_toxicity
from yearmark.llm.word_pieces import count_tokens, read_word_pieces

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative path against TOKENIZER_DIR. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def fold(n_folds: int) -> Column:
    """Return a document's zero-based fold, derived from the CRC-32 of its id as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def train_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Fit the toxicity model, holding out a third of the labels."""
    labels = read_corpus_table(spark, input_dir, "labels").filter(fold(3) != 1)
    return fit_toxicity(read_documents(spark, input_dir), labels)


def toxicity_scores(
    spark: SparkSession, input_dir: str, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    scored_df = train_toxicity_model(spark, input_dir).transform(
        read_documents(spark, input_dir).select("doc_id", "text")
    )
    return scored_df.select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("matches").alias("n_matches"),
    )


def nearest_vectors(
    spark: SparkSession,
    input_dir: str,
    *,
    k: int = 10,
    scale: int = 1024,
    query_every: int = 100,
) -> DataFrame:
    """Find the exact top `k` neighbours, by integer inner product, of embeddings whose id is a multiple of `query_every`."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", scale).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    matches = ImpactIndex.build(vectors, "vec_id", "vector").search(
        queries, "vec_id", "vector", k, skip_own=True
    )
    return matches.withColumnRenamed("id", "vec_id")


def chat_windows(
    spark: SparkSession, input_dir: str, *, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return format_windows(read_corpus_table(spark, input_dir, "conversations"), budget)


def conversation_digests(
    spark: SparkSession, input_dir: str, *, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Compute round-trip digests of formatted conversations to verify that no text is lost or trained on twice."""
    return compute_round_trip_digests(chat_windows(spark, input_dir, budget=budget))


def credential_report(
    spark: SparkSession, input_dir: str, *, reach: int = 200
) -> DataFrame:
    """List the credentials in every document, with counts and a digest of the high-confidence findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    strong_kinds = [rule.kind for rule in RULES if rule.strong]
    return find_credentials(read_documents(spark, input_dir), reach=reach).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def source_mix(
    spark: SparkSession,
    input_dir: str,
    *,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes so that the data mix matches the source weights."""
    plan = plan_mix(
        read_documents(spark, input_dir),
        round_robin_weights(*weights),
        share=share,
        max_copies=max_copies,
        seed=seed,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document, with a fifth of the labels held out."""
    docs = read_documents(spark, input_dir)
    predictions = fit_languages(docs.filter(fold(5) != 0)).transform(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, input_dir: str, *, vocabulary: str = PIECE_VOCABULARY
) -> DataFrame:
    """Count the words, greedy word-piece tokens and unknown words in every document."""
    counts = count_tokens(
        read_documents(spark, input_dir),
        read_word_pieces(resolve_tokenizer_path(vocabulary)),
    )
    return counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a similarity-preserving fingerprint for every document."""
    return add_fingerprints(read_documents(spark, input_dir)).select(
        "doc_id", "fingerprint"
    )


def neighbour_likeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's similarity to the next one by id, to detect consecutively stored revisions."""
    similarities = compare_texts(
        with_next_text(read_documents(spark, input_dir)), {"next": "next_text"}
    )
    return similarities.select("doc_id", "fingerprint", "near_next")


def near_duplicates(
    spark: SparkSession, input_dir: str, *, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign every document to its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_documents(spark, input_dir), similarity)


def encoding_digests(
    spark: SparkSession, input_dir: str, *, tokenizer: str = BPE_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and return digests for validating other encoders."""
    round_trip_df = BytePairCodec.from_file(
        resolve_tokenizer_path(tokenizer)
    ).round_trip(read_documents(spark, input_dir))
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return round_trip_df.select("doc_id", "n_tokens", *digests)


def shared_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every distinct conversation prefix, with its members and the amount of text saved by sharing it."""
    return describe_trie(
        build_prefix_trie(read_corpus_table(spark, input_dir, "conversations"))
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with a digest of the sorted ids of the conversations that end there."""
    join_keys = ["conv_id", "depth"]
    end_digests = id_digests(trie.ends, join_keys, "member", "ends_sha256")
    return trie.nodes.join(end_digests.hint("merge"), join_keys, "left").fillna(
        {"ends_sha256": EMPTY_SHA256}
    )


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all conversations with alternating roles and no blank or duplicate turns, ready for formatting."""
    return repair_conversations(
        read_corpus_table(spark, input_dir, "conversations")
    ).turns


def conversation_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the structural errors in every conversation and list the minimum-cost edits that repair it."""
    return describe_repair(
        repair_conversations(read_corpus_table(spark, input_dir, "conversations"))
    )


def describe_repair(repair: RepairResult) -> DataFrame:
    """Return the repair report with a digest of each repaired conversation, serialized as `role:text` lines."""
    line = F.concat_ws(":", "role", "text")
    digests = joined_digests(
        repair.turns, ["conv_id"], "turn", line, "\n", "repaired_sha256"
    ).hint("merge")
    digests = digests.withColumnRenamed("conv_id", "repaired_id")
    joined_df = repair.report.join(
        digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left"
    )
    return joined_df.drop("repaired_id").fillna({"repaired_sha256": EMPTY_SHA256})


def packed_sequences(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    capacity: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize all documents and pack them into padded training sequences, recording piece boundaries."""
    packing = _plan_packing(spark, input_dir, tokenizer, capacity, end_id)
    return assemble_sequences(packing.place(packing.pieces), capacity)


def packed_pieces(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    capacity: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    packing = _plan_packing(spark, input_dir, tokenizer, capacity, end_id)
    placements = packing.place(
        packing.pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
    return placements.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _plan_packing(
    spark: SparkSession, input_dir: str, tokenizer: str, capacity: int, end_id: int
) -> Packing:
    return Packing.plan(
        add_token_ids(
            read_documents(spark, input_dir), resolve_tokenizer_path(tokenizer), end_id
        ),
        capacity,
    )


JOBS = (
    toxicity_scores,
    nearest_vectors,
    chat_windows,
    conversation_digests,
    credential_report,
    source_mix,
    document_languages,
    token_counts,
    document_fingerprints,
    neighbour_likeness,
    near_duplicates,
    encoding_digests,
    shared_prefixes,
    repaired_conversations,
    conversation_faults,
    packed_sequences,
    packed_pieces,
)
