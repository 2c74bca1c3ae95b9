"""Views of step records."""

from carelake.plans import warehouse


def test_tree_gives_full_paths(spark):
    rows = [
        ("run", "load", None, 30, "OK", 3.0, None),
        ("step", "facts", None, 20, "OK", 2.0, "load"),
        ("upload", "claims_2014", 1, 20, "OK", 2.0, "facts"),
        ("upload", "claims_2014", 1, 5, "FAILED", 0.0, "facts"),
        ("upload", "elsewhere", 2, 6, "OK", 4.0, "not logged"),
    ]
    log = spark.createDataFrame(
        rows, "event string, name string, upload_id long, rows long, status string, seconds double, parent string"
    )
    views = sorted(tuple(r)[:4] for r in warehouse.step_log_views(log).fillna(-1.0, "value").collect())
    assert views == [
        ("rate", "claims_2014", 5, -1.0), ("rate", "claims_2014", 20, 10.0), ("rate", "elsewhere", 6, 1.5),
        ("top", "load", 30, 3.0),
        ("tree", "load", 30, 3.0), ("tree", "load/facts", 20, 2.0), ("tree", "load/facts/claims_2014", 5, 0.0),
        ("tree", "load/facts/claims_2014", 20, 2.0), ("tree", "not logged/elsewhere", 6, 4.0),
    ]
