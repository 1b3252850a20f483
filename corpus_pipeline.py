"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last return the retained documents with their input schema. Rows with a null ``doc_id`` are dropped,
and rows with the same ``doc_id`` are treated as one document. Empty input produces empty output.
See each operator's docstring for how it handles null, empty and very long texts.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_dedup import drop_duplicate_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import build_lexicon, pack_for_training, read_table
from tillhouse.session import build_session, resolve_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the corpus and drop low-quality or toxic documents."""
    return drop_low_quality(docs, lexicon=build_lexicon(docs, sf_dir))


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves empty."""
    return drop_duplicate_lines(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", keep_first_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    Output goes to ``output_dir``, or by default to a new directory in ``spark.checkpoint.dir``.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_table(spark, work_dir, name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder of the documents, benchmark and any labels"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data, args.output)


if __name__ == "__main__":
    main()
