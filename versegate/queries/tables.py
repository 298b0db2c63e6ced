"""Access to the tables in a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from versegate.functions.text import MODEL_INPUT_TOKENS
from versegate.operators.sampling import union_splits
from versegate.plans.resources import Resources
from versegate.plans.runs import CorpusPaths
from versegate.sources.exports import unpack_exports, unpack_model, unpack_without_ids
from versegate.sources.tables import read_table, spread
from versegate.sources.workspace import create_scratch_folder, scratch_folder

_RESOURCES = (
    "stop_words",
    "token_vectors",
    "lyric_encodings",
    "category_heads",
    "label_terms",
)


@dataclass(frozen=True)
class Tables:
    """Accessor for a directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table without repartitioning, for work that costs no more than the scan."""
        return read_table(self.spark, self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table and partition it so that per-row processing uses all cores."""
        return spread(self.read(name))

    def prepared_songs(self) -> DataFrame:
        """Return the union of the train and test songs with a ``split`` column."""
        return union_splits(self.read("train_lyrics"), self.read("test_lyrics"))

    def stop_list(self) -> list[str]:
        """Return the stop words."""
        return self.resources.stop_list()

    @contextmanager
    def csv_files(self, with_ids: bool = True) -> Iterator[str]:
        """Unpack the archived CSV exports into a temporary directory and yield its path."""
        unpack = unpack_exports if with_ids else unpack_without_ids
        with scratch_folder(self.spark, "exports") as temp_dir:
            unpack(self.spread("song_csv_files"), f"{temp_dir}/csv")
            yield f"{temp_dir}/csv"

    def new_output(self, purpose: str) -> str:
        """Create a directory for query output and return its path."""
        return create_scratch_folder(self.spark, purpose)

    @property
    def corpus(self) -> CorpusPaths:
        """Paths to the prepared train and test tables."""
        return CorpusPaths(self.path("train_lyrics"), self.path("test_lyrics"))

    @property
    def resources(self) -> Resources:
        """Resource tables used to build models."""
        return Resources(self.spark, **{name: self.path(name) for name in _RESOURCES})

    @property
    def fixed_length_resources(self) -> Resources:
        """Resources that limit detector input to the length the supplied model heads expect."""
        return replace(self.resources, max_tokens=MODEL_INPUT_TOKENS)

    def with_pretrained(self, model_name: str) -> Resources:
        """Unpack a pretrained model from ``model_files`` and return resources that include it."""
        model_dir = self.new_output(model_name)
        unpack_model(self.read("model_files"), model_name, model_dir)
        return replace(self.resources, pretrained_model=model_dir)
