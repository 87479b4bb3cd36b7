from revlens import __main__ as cli
from revlens.jobs import all_jobs


def test_every_job_is_listed():
    jobs = all_jobs()
    assert len(jobs) == 79
    assert all(name == job.__name__ for name, job in jobs.items())
    assert {"sentiment_training_run", "auc_roc", "predict_text_stream", "merge_review_export"} <= set(jobs)


def test_cli_runs_a_job(spark, small_dir, capsys):
    assert cli.main(["sentiment_counts", small_dir, "--show", "5"]) == 0
    out = capsys.readouterr().out
    assert "Negative" in out and "Positive" in out
