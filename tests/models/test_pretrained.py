import math
import re

import pyarrow as pa
import pytest

from tests.support.comparing import table, collect_sorted_rows
from tests.support.onnx_models import write_lookup_model
from versegate.models import pretrained
from versegate.models.pretrained import PretrainedEncoder

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")


def songs(spark, *texts):
    rows = [(song_id, text, 0) for song_id, text in enumerate(texts)]
    return table(spark, "song_id bigint, text string, label int", rows)


def probability(logit: float):
    return pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)


@pytest.mark.parametrize("scheme", ["", "file://"], ids=["path", "URI"])
def test_encoder_averages_over_all_windows(spark, tmp_path, scheme):
    model_dir = scheme + write_lookup_model(
        tmp_path, {"a": [1, 0] * 16, "b": [0, 1] * 16}
    )
    df = songs(spark, "A b", "a " * 99 + "b", "a unknown", "", None)
    embedded = collect_sorted_rows(
        PretrainedEncoder(model_dir, dimension=32, max_tokens=3).embed(df)
    )
    expected = [[0.5, 0.5], [0.99, 0.01], [0.5, 0], [0, 0], [0, 0]]
    assert [vector for *_, vector in embedded] == [
        pytest.approx(pair * 16) for pair in expected
    ]


def test_adds_special_tokens_to_every_window(spark, tmp_path):
    model_dir = write_lookup_model(
        tmp_path, {"[CLS]": [1, 0, 0], "[SEP]": [0, 1, 0], "a": [0, 0, 1]}
    )
    tokenizer = tokenizers.Tokenizer.from_file(f"{model_dir}/tokenizer.json")
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    tokenizer.save(f"{model_dir}/tokenizer.json")
    embedded = PretrainedEncoder(model_dir, dimension=3, max_tokens=4).embed(
        songs(spark, "a " * 10)
    )
    assert collect_sorted_rows(embedded.select("embedding")) == [([0.25, 0.25, 0.5],)]


def test_distributes_long_text_windows_across_tasks(spark, tmp_path, capsys):
    model_dir = write_lookup_model(tmp_path, {"a": [1, 0], "b": [0, 1]})
    mostly_a = (7, "a " * 300 + "b " * 100)
    only_b = (7, "b " * 400)
    df = table(
        spark, "song_id bigint, text string", [mostly_a, mostly_a, only_b, (7, "a")]
    )
    embedded = PretrainedEncoder(model_dir, dimension=2, max_tokens=7).embed(df)
    expected = [(7, [0, 1]), (7, [0.75, 0.25]), (7, [0.75, 0.25]), (7, [1, 0])]
    assert sorted(collect_sorted_rows(embedded)) == expected
    embedded.explain()
    assert re.search(r"Exchange hashpartitioning\(\S+, place#", capsys.readouterr().out)


def test_limits_tokens_per_inference_batch(spark, tmp_path, monkeypatch):
    model = pretrained._distribute_model(
        spark, write_lookup_model(tmp_path, {"a": [1], "b": [0]}), 512
    )
    _, session = model._loaded()
    lengths = [500, 10, 100, 20] * 10
    batch_token_counts = []
    original_run = session.run

    def run_spy(output_names, input_feed):
        batch_token_counts.append(input_feed["input_ids"].size)
        return original_run(output_names, input_feed)

    monkeypatch.setattr(session, "run", run_spy)
    outputs = model.run(model.cut(pa.array(["a" + " b" * (n - 1) for n in lengths])))
    means = [window["outputs"][0][0] for (window,) in outputs.to_pylist()]
    assert means == pytest.approx([1 / n for n in lengths])
    assert max(batch_token_counts) < 1000


def test_missing_model_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        PretrainedEncoder(str(tmp_path)).embed(songs(spark, "la"))
