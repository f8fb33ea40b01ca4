"""End-to-end CLI tests, from synthetic CSV input to the predictions file."""

import random

import pandas as pd
import pytest

from secondsale import cli
from secondsale.learning.ensemble import Ensemble
from secondsale.sources.folder import Folder
from tests.building import SELLERS, USERS, make_dirty_csv_lines, random_actions


def test_steps_run_separately_and_read_previous_step_output(spark, tmp_path, capsys):
    rng = random.Random(2)
    train_pairs = [
        (rng.choice(USERS), rng.choice(SELLERS), rng.randrange(2)) for _ in range(120)
    ]
    files = {
        "log": make_dirty_csv_lines(rng, random_actions(rng, 300)),
        "profiles": make_dirty_csv_lines(
            rng, [(user, user % 9, user % 2) for user in USERS]
        ),
        "train_pairs": make_dirty_csv_lines(rng, train_pairs),
        "test_pairs": ["1,100,", "1,100,", "555,555,", "2,101,1"],
    }
    for name, lines in files.items():
        (tmp_path / "export" / name).mkdir(parents=True)
        (tmp_path / "export" / name / "part.csv").write_text(
            "\n".join(["header", *lines]), encoding="utf-8"
        )
    output_args = ["--output", str(tmp_path / "run")]

    cli.main(["features", "--input", str(tmp_path / "export"), *output_args], spark)
    with pytest.raises(FileNotFoundError):
        cli.main(["test", *output_args], spark)
    cli.main(["test", "train", *output_args], spark)

    model_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "run").rglob("model.json")
    }
    cli.main(
        [
            "features",
            "train",
            "--resume",
            "--input",
            str(tmp_path / "export"),
            *output_args,
        ],
        spark,
    )
    assert len(model_mtimes) == 10 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in model_mtimes.items()
    )

    assert "blend" in capsys.readouterr().out
    predictions = pd.concat(
        map(
            pd.read_csv, (tmp_path / "run" / "scores" / "predictions_csv").glob("*.csv")
        )
    )
    assert predictions.columns.tolist() == ["user_id", "seller_id", "score", "label"]
    assert sorted(predictions.user_id) == [1, 1, 555]
    assert (
        predictions.score.between(0, 1).all()
        and predictions[predictions.user_id == 1].score.nunique() == 1
    )


def test_trains_from_individual_files_and_scoring_preserves_input_columns(
    spark, tmp_path
):
    rng = random.Random(3)
    files = {
        "--log": random_actions(rng, 300),
        "--profiles": [(user, user % 9, user % 2) for user in USERS],
        "--train-pairs": [
            (rng.choice(USERS), rng.choice(SELLERS), rng.randrange(2))
            for _ in range(120)
        ],
    }
    output_args = ["--output", str(tmp_path / "run")]
    input_args = []
    for index, (option, rows) in enumerate(files.items()):
        (tmp_path / f"{index}.txt").write_text(
            "\n".join(["header", *make_dirty_csv_lines(rng, rows)]), encoding="utf-8"
        )
        input_args += [option, str(tmp_path / f"{index}.txt")]
    cli.main(
        [
            "features",
            "train",
            *input_args,
            "--max-depth",
            "9",
            "--min-leaf-rows",
            "1",
            *output_args,
        ],
        spark,
    )
    forest = (
        Ensemble.load(Folder(spark, str(tmp_path / "run" / "models")))
        .families[1]
        .models[0]
        .fitted
    )
    assert (forest.getMaxDepth(), forest.getMinInstancesPerNode()) == (9, 1)

    (tmp_path / "new.csv").write_text(
        'buyer,shop,label,note\n1,100,,"a,b"\n1,100,,c\n2,101,,d\n555,555,,e\n'
    )
    cli.main(["score", "--pairs", str(tmp_path / "new.csv"), *output_args], spark)
    predictions = pd.concat(
        map(
            pd.read_csv, (tmp_path / "run" / "scores" / "predictions_csv").glob("*.csv")
        )
    )
    assert predictions.columns.tolist() == ["buyer", "shop", "note", "score", "label"]
    assert sorted(zip(predictions.buyer, predictions.note)) == [
        (1, "a,b"),
        (1, "c"),
        (2, "d"),
        (555, "e"),
    ]
    assert predictions.score.between(0, 1).all() and predictions.score.nunique() == 3


def test_features_step_requires_input_folder():
    with pytest.raises(SystemExit):
        cli.parse_arguments(["all", "--output", "somewhere"])
