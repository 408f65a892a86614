"""Turn raw documents into packed training sequences with a five-stage pipeline built on ``ordermill.llm``.

Each stage consumes the full output of the previous one. The first four only filter rows and preserve the schema.
Null IDs, null texts, duplicate rows and empty tables are handled as documented by the underlying operators.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.byte_bpe import tokenizer_path
from ordermill.llm.exact_dedup import deduplicate_texts
from ordermill.llm.jaccard_join import drop_near_duplicates
from ordermill.llm.language_id import filter_by_language, train_language_model
from ordermill.llm.packing import pack_documents
from ordermill.llm.quality import filter_by_quality, train_quality_model
from ordermill.llm.queries import PACKING_TOKENIZER
from ordermill.scratch import discard, materialize
from ordermill.session import start_session
from ordermill.sources.warehouse import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or doesn't confidently match any language in ``lang``."""
    return filter_by_language(docs, train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table. No-op without labels."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest ID."""
    return deduplicate_texts(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return their token IDs as segments of packed 2048-token sequences."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the tables documents and labels; it is only read",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces as Parquet"
    )
    args = parser.parse_args(argv)
    run(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
