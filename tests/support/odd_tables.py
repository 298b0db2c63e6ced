"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import json
from datetime import datetime
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
ID = pa.int64()
LABEL = pa.int32()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float32())
METADATA = pa.map_(TEXT, TEXT)

JANUARY = datetime(2024, 1, 5, 23, 59)
MARCH = datetime(2024, 3, 1)
CATEGORIES = ("obscene", "insult", "severe_toxic", "identity_hate", "threat", "toxic")
KNOWN_TOKENS = (
    "the",
    "a",
    "sun",
    "moon",
    "rain",
    "grr",
    "bah",
    "café",
    "don't",
    "[PAD]",
)
REFRAIN = "one two three four five"
CSV_HEADER = "song_id,artist,title,genre,text,Explicit"


def write(folder: Path, with_songs: bool = True) -> None:
    """Write all tables. If ``with_songs`` is false, only the model resource tables have rows."""
    for builder in (token_vectors, category_heads, stop_words, label_terms):
        pq.write_table(builder(), folder / f"{builder.__name__}.parquet")
    data_tables = {
        "songs_raw": songs_raw(),
        "song_csv_files": song_csv_files(),
        "train_lyrics": prepared(TRAINING_SONGS),
        "test_lyrics": prepared(HELD_OUT_SONGS),
        "lyric_encodings": lyric_encodings(),
        "class_annotations": class_annotations(),
        "run_predictions": run_predictions(),
        "metric_files": metric_files(),
    }
    for name, rows in data_tables.items():
        pq.write_table(
            rows if with_songs else rows.slice(0, 0), folder / f"{name}.parquet"
        )


def songs_raw() -> pa.Table:
    rows = [
        (5, "Ava", REFRAIN, "Yes", JANUARY),
        (5, "Ava", REFRAIN, "Yes", JANUARY),
        (5, "ava", "[Chorus]\r\nOne, TWO; three\u2003four five!", "\tNE ", MARCH),
        (9, None, REFRAIN.upper(), "no", None),
        (4, "Bo", "six seven eight nine ten", "0", JANUARY),
        (-3, "Bo", "six seven eight nine ten www.example.org", "\u00a0E\x1f", None),
        (6, "Bo", "only in the first load", "Non Explicit", JANUARY),
        (7, "Bo", "only in the first load", "TRUE", MARCH),
        (
            8,
            "",
            "İ ÉÀ × ÿŸ œuf don’t don't [open\nclosed] [a [b] c] ahttp://x\u2028y",
            "1",
            MARCH,
        ),
        (10, "Cy", "four words too few", "clean", JANUARY),
        (11, "Cy", "[only a tag of many words]", "yes", JANUARY),
        (12, "Cy", "flag is of no use", "1.0", MARCH),
        (13, "Cy", "flag is missing from this", None, MARCH),
        (14, "Cy", "inner space is not stripped", "non  explicit", JANUARY),
        (15, None, None, "maybe", JANUARY),
        (16, None, "", "", JANUARY),
        (17, None, " \t\x0b ", "no", JANUARY),
        (18, "Di", "  Привет  мир\f😀 \n", "no", JANUARY),
        (2**63 - 1, "Di", "sun " * 512 + "grr " * 600, "explicit", MARCH),
    ]
    songs = _make_arrow_table(
        rows, song_id=ID, artist=TEXT, text=TEXT, explicit=TEXT, added_at=TIME
    )
    null_titles = pa.nulls(len(rows), TEXT)
    return songs.add_column(2, "title", null_titles).add_column(
        3, "genre", songs["artist"]
    )


def song_csv_files() -> pa.Table:
    contents = [
        None,
        "",
        CSV_HEADER,
        f"\n\r\n{CSV_HEADER.upper()}\r\n\r\n7,A,T,pop,{REFRAIN},Yes\r\n3,A,T,pop,{REFRAIN},No\n",
        f'{CSV_HEADER}\n1,"B, C","say ""hi""",,"first line\n\nand a second\r\none\\",E\n2,short\n,,,,,',
        f'{CSV_HEADER}\n4,a,b,c,too many fields in here,no,\n5, pad ,"",#,"{REFRAIN} six",1\n \n""\n',
        f"{CSV_HEADER}\nx,a,b,c,{REFRAIN} six,0\n,a,b,c,a song without an id,1\n#6,a\n#6,a\n",
    ]
    rows = [
        (file_id, JANUARY, content)
        for file_id, content in enumerate(contents, start=-4)
    ]
    return _make_arrow_table(rows, file_id=ID, exported_at=TIME, content=TEXT)


TRAINING_SONGS = [
    *((song_id, f"the sun and a moon rain w{song_id}", 0) for song_id in range(1, 7)),
    *((song_id, f"grr grr bah the sun café w{song_id}", 1) for song_id in range(7, 13)),
    (13, "the a don't the a", 0),
    (14, "none of these has vectors", 1),
    (15, "none of these has vectors", 0),
    (-16, " ".join(["moon"] * 512 + ["grr"] * 100), 1),
]
HELD_OUT_SONGS = [
    (21, "sun moon rain rain new", 0),
    (22, "new rain sun rain moon", 0),
    (23, "grr bah grr café the", 1),
    (24, "the a don't the a", 0),
    (25, "nothing here is known yet", 1),
    (26, " ".join(["sun"] * 512 + ["grr"] * 200), 1),
    (27, " ".join(["sun"] * 511 + ["bah"]), 0),
    (28, "grr bah grr café the", 0),
]


def prepared(songs) -> pa.Table:
    return _make_arrow_table(songs, song_id=ID, text=TEXT, label=LABEL)


def lyric_encodings() -> pa.Table:
    def make_sentences(*vectors):
        return [
            {"metadata": {"sentence": "0"}, "embeddings": vector} for vector in vectors
        ]

    rows = [
        (song_id, make_sentences(_random_vector(song_id)))
        for song_id in (1, 2, 7, 8, 21, 23, 99)
    ]
    rows += [
        (3, None),
        (4, []),
        (5, [None, *make_sentences(_random_vector(5))]),
        (6, make_sentences(None)),
        (9, make_sentences([])),
        (10, make_sentences(_random_vector(10)[:511], _random_vector(10))),
        (22, make_sentences([0.0] * 512, _random_vector(22))),
    ]
    for song_id, invalid_value in {11: nan, 12: inf, 24: -inf, 25: None}.items():
        rows.append(
            (
                song_id,
                make_sentences([1.0, invalid_value, *_random_vector(song_id)[2:]]),
            )
        )
    data_type = pa.list_(pa.struct({"metadata": METADATA, "embeddings": VECTOR}))
    return _make_arrow_table(rows, song_id=ID, sentence_embeddings=data_type)


def class_annotations() -> pa.Table:
    def make_annotation(result, **metadata):
        return {"result": result, "metadata": metadata}

    cases = [
        None,
        [],
        [None, make_annotation("toxic", toxic="0.9")],
        [{"result": None, "metadata": None}],
        [make_annotation("explicit", explicit=" 7.5E-01 ", threat="0.5", insult=".5")],
        [
            make_annotation(
                "Explicit", explicit="0,73", Insult="0.9", toxic="n/a", toxicity="+0.25"
            )
        ],
        [
            make_annotation("TOXIC", explicit="NaN", toxic="Infinity", obscene="1e999"),
            make_annotation("clean"),
        ],
        [
            make_annotation(
                "toxic ",
                explicit="0.5d",
                toxic="0x1p-1",
                toxicity=None,
                threat="0.49999",
            )
        ],
        [make_annotation("clean", explicit="0.9", **dict.fromkeys(CATEGORIES, "-0.1"))],
        [make_annotation("toxic", toxic="0.6", insult="0.15")],
        [make_annotation("toxic", toxic="0.8", insult="0.3")],
    ]
    rows = [
        (
            min(song_id, 9),
            model,
            (0, 1, 1, None, 0, 2)[song_id % 6],
            annotations,
            JANUARY,
        )
        for model in ("zero_shot", "toxicity", "categories", "Categories")
        for song_id, annotations in enumerate(cases)
    ]
    rows += [
        rows[4],
        (50, "toxicity", 1, cases[9], None),
        (51, "other", 1, cases[9], None),
    ]
    data_type = pa.list_(pa.struct({"result": TEXT, "metadata": METADATA}))
    return _make_arrow_table(
        rows, song_id=ID, model=TEXT, label=LABEL, annotations=data_type, scored_at=TIME
    )


def run_predictions() -> pa.Table:
    predictions_by_model = {
        "ordinary": [
            (1, 1.0, 0.9),
            (1, 1.0, 0.9),
            (0, 1.0, 0.9),
            (1, 0.0, 0.4),
            (0, 0.0, 0.1),
        ],
        "signed/margins +%": [
            (1, 1.0, 0.0),
            (0, 0.0, -0.0),
            (0, 0.0, -2.5),
            (1, 0.0, -1e300),
        ],
        "not finite": [
            (1, 1.0, nan),
            (1, 1.0, inf),
            (0, 0.0, -inf),
            (0, 1.0, 0.5),
            (1, 0.0, None),
        ],
        "never flags": [(1, 0.0, 0.5), (0, 0.0, 0.5), (0, None, 0.7)],
        "one class": [(0, 0.0, 0.2), (0, 1.0, 0.8)],
        "007": [(1, 1.0, 1.0)],
        "": [(None, None, None), (2, 1.0, 0.3), (1, 0.5, 0.3)],
        "模型" * 40: [(1, 1.0, 0.7), (0, 0.0, 0.3)],
    }
    song_ids = (26, 26, 27, 1, 404)
    rows = [
        (song_id, model, *prediction, None)
        for model, predictions in predictions_by_model.items()
        for song_id, prediction in zip(song_ids, predictions)
    ]
    float_columns = {"prediction": pa.float64(), "score": pa.float64()}
    return _make_arrow_table(
        rows, song_id=ID, model=TEXT, label=LABEL, **float_columns, scored_at=TIME
    )


def metric_files() -> pa.Table:
    best = {"model": "a", "f1_weighted": 0.9, "accuracy": 1}
    tied = {"model": "b", "f1_weighted": 0.9}
    wrong_types = {
        "model": 7,
        "f1_weighted": "0.99",
        "auc_roc": True,
        "f1_macro": [0.5],
    }
    part_files = {
        "single": [json.dumps(best, indent=2)],
        "in pieces": [
            '{"model": "b",',
            None,
            "",
            '"f1_weighted": 9e-1, "train_time_s": 12}',
        ],
        "array": [json.dumps([3, None, tied, [best], best, wrong_types, {}])],
        "results": [
            json.dumps({"model": "outer", "results": [{"model": "A"}, {"model": "c"}]})
        ],
        "no results": [
            json.dumps({"model": "d", "f1_weighted": -0.5, "results": "none"})
        ],
        "only mistyped": [json.dumps(wrong_types)],
        "no records": ["[]"],
        "no parts": [],
        "blank": [" \t\n", None],
        "cut off": ['{"model": "a", "f1_weighted": 0.'],
        "two documents": [json.dumps(best), json.dumps(tied)],
        "trailing text": ['{"model": "a"}, "x"]'],
        "a string": ['"{}"'],
        "single quotes": ["{'model': 'a'}"],
    }
    rows = [
        (folder, name, "x")
        for folder in part_files
        for name in ("_SUCCESS", ".part-00000.crc")
    ]
    for folder, contents in part_files.items():
        rows += reversed(
            [(folder, f"part-{n:05}", text) for n, text in enumerate(contents)]
        )
    return _make_arrow_table(rows, folder=TEXT, file_name=TEXT, content=TEXT)


def token_vectors() -> pa.Table:
    rows = [
        (token, _random_vector(100 + index)) for index, token in enumerate(KNOWN_TOKENS)
    ]
    return _make_arrow_table(rows, token=TEXT, vector=VECTOR)


def category_heads() -> pa.Table:
    rows = [
        (name, -0.1 * n, _random_vector(200 + n))
        for n, name in enumerate(reversed(CATEGORIES), 1)
    ]
    return _make_arrow_table(rows, category=TEXT, bias=pa.float64(), weights=VECTOR)


def stop_words() -> pa.Table:
    return pa.table({"word": ["the", "a", "and", "don't", "back\\slash", "${x}"]})


def label_terms() -> pa.Table:
    terms_by_label = {
        "explicit": ["grr", "GRR", "bah", "two words", None],
        "clean": ["Sun", "moon", "unheard"],
        "insult": ["bah", "bah", "grr"],
        "toxic": ["Bah", "grr"],
        "unrelated": ["rain"],
    }
    rows = [(label, term) for label, terms in terms_by_label.items() for term in terms]
    return _make_arrow_table(rows, label_name=TEXT, term=TEXT)


def _random_vector(seed: int) -> list[float]:
    return np.random.default_rng(seed).normal(0.02, 0.2, 512).tolist()


def _make_arrow_table(rows, **column_types) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
