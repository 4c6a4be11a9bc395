"""Tests for the input query plan used when training with profile columns."""

from ebbwatch.models.boosting import ChurnModel, TreeSettings
from ebbwatch.plans.profiles import train_with_profiles


def test_training_scans_do_not_recompute_profile_join(
    spark, odd_dir, monkeypatch, capsys
):
    original_fit = ChurnModel.fit

    def explain_then_fit(df, *args):
        df.explain("formatted")
        return original_fit(df, *args)

    monkeypatch.setattr(ChurnModel, "fit", explain_then_fit)
    train_with_profiles(spark, odd_dir, settings=TreeSettings(max_depth=1, trees=1))
    plan = capsys.readouterr().out
    assert "segment" in plan and "Join" not in plan and "Exchange" not in plan
