import pytest

from loadwright.llm.__main__ import JOBS, main
from tests.support import to_multiset


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.splitlines())


def test_job_writes_full_result(spark, documents, tmp_path):
    documents("a b", "c", "a\tb").write.parquet(str(tmp_path / "documents.parquet"))
    main(["exact_duplicates", str(tmp_path), "--output", str(tmp_path / "groups")])
    output_df = spark.read.parquet(str(tmp_path / "groups"))
    assert to_multiset(output_df.select("doc_id", "keep_id")) == to_multiset(
        [(0, 0), (1, 1), (2, 0)]
    )
