"""Corpus table definitions and the schemas that the operators expect."""

from pyspark.sql import DataFrame, SparkSession

from tensortables.sources.tables import Table


class CorpusTable(Table):
    """A table loaded with all stored columns, since corpora may extend the declared schema."""

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return spark.read.parquet(self.path(data_dir))


DOCUMENTS = CorpusTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = CorpusTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = CorpusTable("benchmark", "item_id bigint, text string")
PAGES = CorpusTable("pages", "page_id bigint, url string, html string")
VECTORS = CorpusTable("embeddings", "vec_id bigint, embedding array<float>")
