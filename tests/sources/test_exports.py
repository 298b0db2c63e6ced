from pathlib import Path

from tests.support.comparing import table
from versegate.queries.tables import Tables

# Synthetic CSV exports for this test.
FILE_CONTENTS = [
    'id,text\n1,"two\r\nlines"\n',
    "id,text\n2,été",
    "id,text\n2,été",
    "",
    None,
]


def test_export_without_ids_writes_same_files_to_flat_directory(
    spark, tmp_path, shared_folder
):
    exports_df = table(
        spark, "file_id bigint, content string", [*enumerate(FILE_CONTENTS)]
    )
    tables = Tables(spark, str(tmp_path))
    exports_df.coalesce(1).write.parquet(tables.path("song_csv_files"))

    with tables.csv_files() as csv_dir:
        expected = sorted(file.read_bytes() for file in Path(csv_dir).glob("*/part-*"))
    with tables.csv_files(with_ids=False) as csv_dir:
        assert (
            sorted(file.read_bytes() for file in Path(csv_dir).glob("part-*"))
            == expected
        )
        assert not any(entry.is_dir() for entry in Path(csv_dir).iterdir())
    assert len(expected) == len(FILE_CONTENTS)
