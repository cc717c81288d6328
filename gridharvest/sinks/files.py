"""Write one file per row with an exact file name and content, which Spark's built-in writers don't support."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from gridharvest.sources.files import make_folder


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's `content` to the file given by `name`, on the executors. Names must not contain a slash.

    Each file is written to a temporary path and then renamed, so failed or retried tasks are safe.
    """
    uri = make_folder(files_df.sparkSession, output_dir).replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["content"]):
                if "/" in file_name:
                    raise ValueError(f"Not a plain file name: {file_name}")
                temp_path = f"{base_path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{base_path}/{file_name}")
            yield batch.select(["name"])

    contents_df = files_df.selectExpr(
        "name", "coalesce(binary(content), X'') AS content"
    )
    contents_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()
