import pytest
from pyspark.errors import AnalysisException

from beatlake.llm.__main__ import main
from tests.llm.support import documents, assign_doc_ids, generate_text


def test_command_writes_output_and_does_not_overwrite(spark, tmp_path):
    docs = documents(spark, assign_doc_ids([generate_text(1, 100), "too short"]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    args = ["quality", "--data", str(tmp_path), "--output", str(tmp_path / "verdicts")]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    result_df = spark.read.parquet(args[-1]).select("doc_id", "kept")
    assert dict(result_df.collect()) == {0: True, 1: False}
