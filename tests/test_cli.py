from __future__ import annotations

import gzip
import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from moodwire import cli
from moodwire.sources import models
from moodwire.sources.results import ResultStore
from moodwire.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.examples import FIRST_HOUR, POSTS_SCHEMA, at, post

TRAIN_COMMAND = "train --training-files a --test-files b --iterations 5 --output-folder c --model-name d"
MONITOR_COMMAND = "monitor --model a --negative-threshold -0.2 --positive-threshold 0.3 --store b --inbox c"


@pytest.mark.parametrize("line", [TRAIN_COMMAND, MONITOR_COMMAND])
def test_command_exits_when_required_option_is_missing(line, capsys):
    parser, argv = cli.build_parser(), line.split()
    parser.parse_args(argv)
    for i in range(1, len(argv), 2):
        with pytest.raises(SystemExit):
            parser.parse_args(argv[:i] + argv[i + 2 :])
        assert f"required: {argv[i]}" in capsys.readouterr().err


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""

    def run_command(command):
        cli.main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_to_dashboard_and_backup_restore(
    spark, frame, run, tmp_path, capsys
):
    def read_timeline():
        return ResultStore(spark, str(tmp_path / "store")).read("timeline")

    labelled_csv = (
        "sentiment,content\n" + "4,what a lovely day\n0,what an awful day\n" * 5
    )
    (tmp_path / "train.csv.gz").write_bytes(gzip.compress(labelled_csv.encode()))
    (tmp_path / "test.csv").write_text(labelled_csv)
    posts = [post(1, 0, "Lovely!"), post(2, 1, "so awful"), post(3, 2, "a day")]
    frame(posts, POSTS_SCHEMA).write.parquet(str(tmp_path / "inbox"))
    model_args = "--model ~/models/m --negative-threshold -0.2 --positive-threshold 0.3"
    expected_counts = [(FIRST_HOUR, 3, 1, 1, 1)]

    file_args = "--training-files ~/train.csv.gz --test-files ~/test.csv"
    assert (
        run(
            f"train {file_args} --iterations 5 --output-folder ~/models --model-name m"
        ).count("100.0|")
        == 2
    )

    run(f"classify {model_args} --texts ~/inbox --keep post_id --output ~/labels")
    labels = spark.read.parquet(str(tmp_path / "labels")).select("post_id", "sentiment")
    assert_same_rows(labels, [(1, "Positive"), (2, "Negative"), (3, "Neutral")])

    run(f"monitor {model_args} --inbox ~/inbox --store ~/store --until end-of-feed")
    assert_same_rows(read_timeline(), expected_counts)
    with pytest.raises(SystemExit):
        run(f"monitor {model_args} --inbox ~/labels --store ~/store --until caught-up")
    assert "this store follows" in capsys.readouterr().err
    output = run("dashboard --store ~/store")
    assert "Lovely!" in output and "2025-03-10 - 6:00 to 7:00" in output

    run("export --store ~/store --backup ~/backup.json")
    assert (
        len(json.loads((tmp_path / "backup.json").read_text())["classifiedTweets"]) == 2
    )
    for recovery_command in (
        "restore --backup ~/backup.json",
        f"rebuild {model_args} --posts ~/inbox",
    ):
        run("reset --store ~/store")
        assert read_timeline().isEmpty()
        run(f"{recovery_command} --store ~/store")
        assert_same_rows(read_timeline(), expected_counts)


def test_backfill_relabel_and_merge_update_store(
    spark, frame, classifier, run, tmp_path
):
    base_model = classifier.model
    for model in (
        base_model,
        replace(
            base_model,
            name="gloomy",
            weights=base_model.weights.withColumn("weight", lit(-1.0)),
        ),
    ):
        models.save_model(model, str(tmp_path))
    frame([post(1, 0, "lovely"), post(2, 1, "nice")], POSTS_SCHEMA).write.json(
        str(tmp_path / "inbox")
    )
    spark.read.json(str(tmp_path / "inbox"), POSTS_SCHEMA).write.parquet(
        str(tmp_path / "archive")
    )
    frame([(1, at(0), 5, 0, 0, 5)], SCHEMAS["count_updates"]).write.parquet(
        str(tmp_path / "updates")
    )
    options = "--store ~/store --negative-threshold -0.2 --positive-threshold"

    run(
        f"monitor {options} 0.3 --model ~/tiny --inbox ~/inbox --format json --kind count-once --until end-of-feed"
    )
    run(f"backfill {options} 0.3 --model ~/gloomy --old-model ~/tiny --posts ~/archive")
    run(f"relabel {options} 0.5")
    run("merge --store ~/store --updates ~/updates")

    store = ResultStore(spark, str(tmp_path / "store"))
    assert_same_rows(store.read("timeline"), [(FIRST_HOUR, 7, 0, 2, 5)])
    assert [row.content for row in store.read("posts").collect()] == ["lovely"]


def test_dashboard_fails_when_store_does_not_exist(run, capsys):
    with pytest.raises(SystemExit):
        run("dashboard --store ~/mistyped")
    assert "no result store" in capsys.readouterr().err


def test_runs_query_by_name(run, data_dir):
    assert "wrong_shape" in run(f"query model_load_validate --data-dir {data_dir}")
