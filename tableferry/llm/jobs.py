"""Predefined jobs that run each operator with production settings on the tables in a directory.

Jobs output counts and digests instead of texts and token ids, so runs are cheap to compare. The
``*_SQL`` constants are equivalent DuckDB queries for the jobs that can be expressed in SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.exact_dedup import find_exact_duplicates
from tableferry.llm.language_id import identify_languages, train_language_model
from tableferry.llm.mixing import plan_mix, repeating_weights
from tableferry.llm.neighbours import nearest_neighbours
from tableferry.llm.packing import Limits, pack_sequences
from tableferry.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tableferry.llm.simhash import find_near_duplicates
from tableferry.llm.substring_dedup import remove_repeated_words
from tableferry.llm.suffix_dedup import remove_repeated_bytes
from tableferry.llm.token_files import read_token_files, write_token_files
from tableferry.llm.tokenizer import Vocabulary
from tableferry.scratch import create_work_folder
from tableferry.storage import join_uri

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LIMITS = Limits(tokens=2048, segments=64, loss_tokens=2048)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(join_uri(str(data_dir), f"{name}.parquet"))


def load_vocabulary(
    spark: SparkSession, end_id: int, folder: str | None = None
) -> Vocabulary:
    """Load the byte-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    uri = join_uri(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary.load(spark, uri, end_id)


def _removed_count() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 35-word span and summarize each document's remaining text."""
    return remove_repeated_words(read_table(spark, data_dir), window=35).select(
        "doc_id", "n_words", _removed_count(), F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 35 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY content) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates after whitespace normalization and report which copy is kept."""
    return find_exact_duplicates(read_table(spark, data_dir))


EXACT_DEDUP_SQL = r"""
WITH evened AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM evened
WINDOW copies AS (PARTITION BY text)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with repeating weights 5, 2, 1 and report the words sampled per document."""
    docs = read_table(spark, data_dir)
    plan = plan_mix(
        docs, repeating_weights(docs, SOURCE_WEIGHTS), share=1.0, max_copies=3
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every previously seen 100-byte span and summarize each document's remaining text."""
    return remove_repeated_bytes(read_table(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        _removed_count(),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_reduce(list_transform(list_zip(q.vector, c.vector), lambda x: x[1] * x[2]),
                       lambda a, b: a + b) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back and summarize each document."""
    folder = create_work_folder(spark)
    write_token_files(
        read_table(spark, data_dir), folder.uri, load_vocabulary(spark, end_id=0)
    )
    folder.remove_at_exit()
    return read_token_files(spark, folder.uri).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plaintext secrets per document and list all findings, including encoded ones."""
    plaintext = F.filter("findings", lambda finding: F.size(finding["layers"]) == 0)

    def count_plaintext(kind: str) -> Column:
        return F.size(
            F.filter(plaintext, lambda finding: finding["kind"] == kind)
        ).cast("long")

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_plaintext(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        F.sha2(format_findings(plaintext), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and report the position of each segment."""
    return packed_pieces(read_table(spark, data_dir)).drop("token_ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents with the production limits, returning segments with token ids and a CRC32."""
    vocabulary = load_vocabulary(docs.sparkSession, end_id=1)
    return pack_sequences(docs, vocabulary, SEQUENCE_LIMITS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "token_ids",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict on all of them."""
    docs = read_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 3-word shingles, linking pairs within Hamming distance 3."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir), shingle=3, max_distance=3
    )
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return clusters.select("doc_id", fingerprint.alias("fingerprint"), "component_id")
