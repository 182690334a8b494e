"""Session helpers and the command-line entry point."""

from marketstar.__main__ import job_names, main
from marketstar.session import checkpoint_root, use_utc


def test_checkpoint_root_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")


def test_utc_is_pinned(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_cli_lists_and_runs_jobs(spark, sf001, tmp_path, capsys):
    names = job_names()
    assert "monthly_revenue" in names and "build_star_schema" in names
    assert not any(n.startswith("_") for n in names)
    out = tmp_path / "preview"
    main(["table_preview", sf001, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 5
    main(["customer_location_counts", sf001, "--rows", "1"])
    assert "num_customer_states" in capsys.readouterr().out
