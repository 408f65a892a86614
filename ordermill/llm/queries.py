"""Jobs that run the corpus operators with production parameters on a directory of tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, crc32, equal_null, lit

from ordermill.llm.byte_bpe import tokenizer_path
from ordermill.llm.columns import text_bytes
from ordermill.llm.exact_dedup import find_duplicate_groups
from ordermill.llm.jaccard_join import near_duplicate_groups
from ordermill.llm.language_id import identify_languages, train_language_model
from ordermill.llm.line_dedup import drop_duplicate_runs
from ordermill.llm.neighbours import build_index, nearest_neighbours
from ordermill.llm.packing import pack_documents
from ordermill.llm.quality import score_quality, train_quality_model
from ordermill.llm.sentence_pieces import decode_ids, encode_texts
from ordermill.llm.sharding import assign_shards, document_size
from ordermill.llm.shingles import Similarity
from ordermill.sources.warehouse import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of nearly equal byte size and return each one's position and text checksum."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One fifth of the labels are ``held_out`` from training."""
    held_out = (_assign_fold(5) == 0).alias("held_out")
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose four-word shingles have Jaccard similarity of at least 0.85."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(4, Fraction("0.85"))
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0), k
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether its token ids decode back to the original text."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded = decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), model_file), model_file
    )
    round_trip = equal_null("decoded", "text").alias("round_trip")
    return decoded.select(
        "doc_id", "ids", array_size("ids").alias("n_tokens"), round_trip
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus and report the source document of each removed run."""
    deduplicated = drop_duplicate_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_lines", "removed_runs")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id`` cast to a string. Null ids get -1, so they are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds, lit(-1)
    )
