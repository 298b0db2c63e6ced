"""Check the pretrained transformer queries against unbatched inference on each token window."""

import json

import numpy as np
import pytest

from tests.queries.cases import parametrize_queries
from versegate.functions.vectors import sigmoid
from versegate.queries import embeddings, inference

onnxruntime = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

SMALL_DATASETS = ("small",)


class ReferenceTransformer:
    def __init__(self, model_files: list[dict], name: str):
        content_by_path = {
            row["path"].removeprefix(f"{name}/"): row["content"] for row in model_files
        }
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            content_by_path["model.onnx"], options
        )
        self.tokenizer = tokenizers.Tokenizer.from_buffer(
            content_by_path["tokenizer.json"]
        )
        id2label = json.loads(content_by_path["config.json"]).get("id2label", {})
        self.places = {label: int(index) for index, label in id2label.items()}

    def outputs(self, text: str, hypothesis: str = "") -> list[np.ndarray]:
        token_ids, (cls_id, sep_id) = self._ids(text), map(
            self.tokenizer.token_to_id, ("[CLS]", "[SEP]")
        )
        hypothesis_ids = [*self._ids(hypothesis), sep_id] if hypothesis else []
        window_size = 510 - len(hypothesis_ids)
        windows = (
            token_ids[i : i + window_size]
            for i in range(0, len(token_ids), window_size)
        )
        return [
            self._run([cls_id, *window, sep_id], hypothesis_ids) for window in windows
        ]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _run(self, segment_a: list[int], segment_b: list[int]) -> np.ndarray:
        ids = np.array([segment_a + segment_b])
        type_ids = np.array([[0] * len(segment_a) + [1] * len(segment_b)])
        inputs = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": type_ids,
        }
        feed = {
            model_input.name: inputs[model_input.name]
            for model_input in self.session.get_inputs()
        }
        return self.session.run(None, feed)[0][0]


@pytest.fixture
def texts(read) -> dict[int, str]:
    return {song["song_id"]: song["text"] for song in read("test_lyrics")}


@parametrize_queries(embeddings.pretrained_encoder_inference, on=SMALL_DATASETS)
def test_embedding_is_mean_pooled_over_all_tokens(result, read, texts):
    model = ReferenceTransformer(read("model_files"), "encoder")
    assert len(result) == len(texts) + len(read("train_lyrics"))
    for row in (row for row in result if row["split"] == "test"):
        expected = np.vstack(model.outputs(texts[row["song_id"]])).mean(axis=0)
        assert np.allclose(row["embedding"], expected, atol=1e-4)


@parametrize_queries(inference.pretrained_classifier_inference, on=SMALL_DATASETS)
def test_category_score_is_max_over_windows(result, read, texts):
    model = ReferenceTransformer(read("model_files"), "categories")
    assert sorted(row["song_id"] for row in result) == sorted(texts)
    for row in result:
        max_scores = sigmoid(np.max(model.outputs(texts[row["song_id"]]), axis=0))
        assert all(
            abs(row[label] - max_scores[index]) < 1e-4
            for label, index in model.places.items()
        )
        assert row[row["top_class"]] == max(row[label] for label in model.places)


@parametrize_queries(inference.pretrained_zero_shot_inference, on=SMALL_DATASETS)
def test_zero_shot_score_is_max_over_windows(result, read, texts):
    model = ReferenceTransformer(read("model_files"), "zero_shot")
    assert sorted(row["song_id"] for row in result) == sorted(texts)
    for row in result:
        explicit_logits, clean_logits = (
            np.array(model.outputs(texts[row["song_id"]], f"this song is {label}"))
            for label in ("explicit", "clean")
        )
        score = sigmoid(explicit_logits - clean_logits)[
            :, model.places["entailment"]
        ].max()
        assert row["score"] == pytest.approx(score, abs=1e-4)
        assert (
            row["prediction"]
            == (row["prediction_str"] == "explicit")
            == (row["score"] >= 0.5)
        )
