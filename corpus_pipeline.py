"""Turn raw documents into training batches: quality filtering, exact and near deduplication, decontamination, packing.

Each stage takes a session, the output of the previous stage, and the data directory. All but the last return complete
input rows, regardless of column names. Texts are never truncated, IDs may be null, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import tables
from wardflow.llm.decontamination import remove_contaminated
from wardflow.llm.exact_dedup import remove_copies
from wardflow.llm.packing import plan_batches
from wardflow.llm.quality import QualityModel
from wardflow.llm.simhash import remove_near_copies
from wardflow.sources.warehouse import Warehouse

CORPUS = "corpus"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the input documents and drop the ones it rejects.

    Null, empty and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return QualityModel.fit(docs).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Keep the longest, breaking ties by smallest ID.

    Null, empty and blank texts count as duplicates of each other, as do identical rows.
    """
    return remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of similar SimHash fingerprints.

    Texts without words form a single cluster, and a duplicate row is kept at most once.
    """
    return remove_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Rows that share an ID are either all kept or all dropped.
    """
    return remove_contaminated(docs, tables.benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every document into batches, returning one row per sequence.

    A null or empty text yields a single EOS token, a long text is split into several sequences, and duplicate rows
    are each packed separately.
    """
    return plan_batches(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the batches.

    Each stage's output is written to a Parquet table in the ``corpus`` layer, which the next stage reads.
    """
    warehouse = Warehouse(spark, output_dir)
    df = tables.documents(spark, sf_dir)
    row_counts = {"documents": df.count()}
    for name, stage in STAGES:
        df = warehouse.replace_table(stage(spark, df, sf_dir), CORPUS, name)
        row_counts[name] = df.count()
    warehouse.report("corpus_pipeline", rows=row_counts)
    return df
