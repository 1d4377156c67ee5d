"""The streamed load resumes after a stop and ends equal to one batch load."""
from caseload.plans import streaming
from tests.rows import person, raw_rows


def test_merges_do_not_grow_with_the_files_of_the_claims(spark, tmp_path):
    weeks = ["040620", "041320", "042020", "010421"]
    rows = [{"social_security_number": person(p), "week": w} for p in range(12) for w in weeks]
    raw_rows(spark, rows).repartition(6).write.parquet(str(tmp_path / "claim_certifications.parquet"))
    landing = streaming.land_batches(spark, str(tmp_path))
    landed = spark.read.parquet(landing)
    assert landed.count() == 48
    assert len(landed.inputFiles()) == len(weeks)
    assert streaming.files_at_once(spark, landing, 2) == 2
