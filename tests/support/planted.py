"""An easily separable synthetic corpus with low-dimensional vectors, for fast end-to-end tests."""

import random
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.odd_tables import CATEGORIES, CSV_HEADER, VECTOR, prepared
from versegate.plans.resources import Resources
from versegate.plans.runs import CorpusPaths

DIMENSION = 8
EXPLICIT_WORDS = [f"grr{i}" for i in range(6)]
CLEAN_WORDS = [f"sun{i}" for i in range(6)]
N_TRAIN, N_TEST = 240, 60


def songs(ids: range) -> list[tuple[int, str, int]]:
    """Generate labelled songs. Every third one is explicit and samples from ``EXPLICIT_WORDS``."""
    rng = random.Random(ids.start)
    labels = [int(song_id % 3 == 0) for song_id in ids]
    samples = (
        rng.choices((CLEAN_WORDS, EXPLICIT_WORDS)[label], k=20) for label in labels
    )
    return list(
        zip(ids, (" ".join(["the", *words, "unheard"]) for words in samples), labels)
    )


@dataclass(frozen=True)
class SyntheticDataset:
    """Paths to the synthetic corpus, a CSV export of its training songs and the model resources."""

    corpus: CorpusPaths
    csv: str
    given: Resources

    @classmethod
    def write(cls, spark, folder: Path) -> Self:
        rng = random.Random(1)
        signs = [1.0] * len(EXPLICIT_WORDS) + [-1.0] * len(CLEAN_WORDS)
        vectors = [
            [sign, 3.0, *(rng.gauss() for _ in range(DIMENSION - 2))] for sign in signs
        ]
        head = {"bias": -0.5, "weights": [2.0] + [0.0] * (DIMENSION - 1)}
        label_names = (
            ["explicit"] * len(EXPLICIT_WORDS)
            + ["clean"] * len(CLEAN_WORDS)
            + ["insult"] * len(EXPLICIT_WORDS)
        )
        tables = {
            "train": prepared(songs(range(N_TRAIN))),
            "test": prepared(songs(range(N_TRAIN, N_TRAIN + N_TEST))),
            "stop_words": pa.table({"word": ["the"]}),
            "token_vectors": pa.table(
                {
                    "token": EXPLICIT_WORDS + CLEAN_WORDS,
                    "vector": pa.array(vectors, VECTOR),
                }
            ),
            "category_heads": pa.Table.from_pylist(
                [{"category": c, **head} for c in CATEGORIES]
            ),
            "label_terms": pa.table(
                {
                    "label_name": label_names,
                    "term": EXPLICIT_WORDS + CLEAN_WORDS + EXPLICIT_WORDS,
                }
            ),
        }
        paths = {name: str(folder / f"{name}.parquet") for name in tables}
        for name, table in tables.items():
            pq.write_table(table, paths[name])

        lines = (
            f"{song_id},,,,{text},{label}"
            for song_id, text, label in songs(range(N_TRAIN))
        )
        csv_path = folder / "songs.csv"
        csv_path.write_text("\n".join([CSV_HEADER, *lines]))
        corpus = CorpusPaths(paths.pop("train"), paths.pop("test"))
        return cls(
            corpus, str(csv_path), Resources(spark, dimension=DIMENSION, **paths)
        )
