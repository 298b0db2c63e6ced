from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.support.comparing import table, collect_sorted_rows
from versegate.models.encoders import PooledEncoder
from versegate.models.song_model import SongModel
from versegate.operators.pooling import TokenVectors
from versegate.sources.workspace import job_scratch


def test_scores_all_songs_without_materializing_embeddings(spark, shared_folder):
    vectors = table(spark, "token string, vector array<float>", [("la", [1.0, 2.0])])
    stub_classifier = SQLTransformer(
        statement="SELECT *, 1D AS prediction, 0.75D AS score FROM __THIS__"
    )
    model = SongModel(
        PooledEncoder(TokenVectors(vectors, 2)), PipelineModel([stub_classifier])
    )
    songs = table(
        spark, "song_id bigint, text string", [(1, "la"), (1, "la"), (2, "unheard")]
    )
    with job_scratch(spark, "scoring") as scratch_dir:
        assert collect_sorted_rows(model.predict_all(songs)) == [
            (1, 1, 0.75),
            (1, 1, 0.75),
            (2, None, None),
        ]
        assert not list(Path(scratch_dir).iterdir())
