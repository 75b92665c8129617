from primaledger.llm.__main__ import main
from primaledger.llm.corpus import read_pages


def test_runs_query_and_writes_output(spark, sample_dir, tmp_path):
    main(["page_texts", str(sample_dir), str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert output_df.columns == ["page_id", "url", "text", "n_chars"]
    assert output_df.count() == read_pages(spark, str(sample_dir)).count()
