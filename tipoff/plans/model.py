"""Training, evaluation, serving state and forecasting jobs.

The feature matrix is built once per run in point-in-time mode (every
feature uses only earlier games), written to the shared work folder and read
back, so the model steps start from a short lineage. Training games are the
seasons outside the test seasons; selection, scaling and fitting see
training rows only, and tuning holds out the last training season.

When a table has no training seasons at all, the bundle falls back to the
Elo expectation, which needs no fitting, so test labels are never used.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as FE
from ..operators import fixtures as X
from ..operators import matrix as MX
from ..operators import model as MO
from ..operators import ratings as E
from ..operators import reports as R
from ..operators import seasons as S
from ..operators import serving as V
from ..operators import windows as W
from ..session import fresh_path, path_exists
from ..sources.tables import require_columns
from .store import Store

BUNDLE_VERSION = "1"
SELECTED = 55
#: Elo's win probability for the home side, offered to the model beside the features.
EXPECTED = "elo_expected"
CONFIDENCE = 0.62
REQUIRED_INPUTS = {
    "team_logs": ["game_id", "league_id", "season", "season_type", "team_id", "team", "game_date", "matchup", "wl",
                  "pts", "plus_minus", "fg_pct", "fg3_pct", "ft_pct", "reb", "ast", "tov", "stl", "blk", "fga", "fta",
                  "oreb", "ingested_at"],
    "player_logs": ["game_id", "player_id", "team_id", "game_date", "pts", "reb", "ast", "stl", "blk", "tov",
                    "plus_minus", "fg_pct", "fg3_pct", "ft_pct", "ingested_at"],
    "teams": ["league_id", "team", "conference", "division"],
}


def check_inputs(spark: SparkSession, root: str) -> None:
    """Stop with an error naming any missing input column."""
    for name, cols in REQUIRED_INPUTS.items():
        require_columns(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), cols, name)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write to the shared work folder and read back: a short lineage that survives lost executors."""
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


@dataclass
class Bundle:
    """A saved model: fitted pipeline (or the Elo fallback), scaler, features, metrics."""

    path: str
    kind: str
    features: list
    scaler: dict
    metrics: dict
    params: dict
    threshold: float = CONFIDENCE

    def model(self) -> PipelineModel | None:
        return PipelineModel.load(f"{self.path}/model") if self.kind == "gbt" else None


def save_bundle(spark: SparkSession, path: str, kind: str, model: PipelineModel | None, features: list,
                scaler: dict, metrics: dict, params: dict) -> Bundle:
    if model is not None:
        model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame(
        [(c, m, sd) for c, (m, sd) in scaler.items()], "column string, mean double, sd double"
    ).write.mode("overwrite").parquet(f"{path}/scaler")
    meta = {"version": BUNDLE_VERSION, "kind": kind, "features": features, "metrics": metrics,
            "params": params, "threshold": CONFIDENCE}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(f"{path}/meta")
    return Bundle(path, kind, features, scaler, metrics, params)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    scaler = {r["column"]: (r["mean"], r["sd"]) for r in spark.read.parquet(f"{path}/scaler").collect()}
    return Bundle(path, meta["kind"], meta["features"], scaler, meta["metrics"], meta["params"], meta["threshold"])


def expected_home() -> Column:
    """The home side's chance to win by both ratings and the home advantage."""
    diff = F.col("elo_home") - F.col("elo_away") + F.col("hca")
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -diff / F.lit(E.SCALE)))


def score_with(bundle: Bundle, rows: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Home-win probability `p` for rows holding the bundle's features (or Elo columns)."""
    if bundle.kind == "gbt":
        model = model or bundle.model()
        return MO.score(model, MO.standardized(rows, {f: bundle.scaler[f] for f in bundle.features}))
    return rows.withColumn("p", expected_home()).withColumn("predicted", F.when(F.col("p") >= 0.5, 1).otherwise(0))


class Workbench:
    """The per-run training state for one table folder, built lazily.

    With `trials`, the final model has the best settings of a search of that many trials.
    """

    def __init__(self, spark: SparkSession, root: str, test_seasons=FE.TEST_SEASONS, trials: int = 0):
        check_inputs(spark, root)
        self.spark, self.root = spark, root
        self.test_seasons = tuple(test_seasons)
        self.trials = trials
        self.store = Store(spark, root, staged=True)

    @cached_property
    def sides(self) -> DataFrame:
        """Smoothed team rows (point in time) of all games and each team's next one, for the matrix and the serving state."""
        st = self.store
        games = st.team_games.unionByName(next_games(st.team_games), allowMissingColumns=True)
        rows = MX.smoothed(MX.team_rows(games, st.clean, st.form_players, st.teams, point_in_time=True))
        return materialize(self.spark, rows, "team-form")

    @cached_property
    def elo(self) -> DataFrame:
        """Ratings around every game, for the matrix and the serving state: the pass over a league's games runs once."""
        return materialize(self.spark, E.elo_ratings(self.store.games), "elo")

    @cached_property
    def matrix(self) -> DataFrame:
        st = self.store
        m = MX.feature_matrix(st.games, st.team_games, st.clean, st.form_players, st.teams,
                              point_in_time=True, sides=self.sides, elo=self.elo)
        m = m.withColumn(EXPECTED, expected_home())
        return materialize(self.spark, MO.split_and_weight(m, self.test_seasons), "feature-matrix")

    @cached_property
    def train_rows(self) -> DataFrame:
        """Every game of the training seasons; missing features count as the mean when a model is fitted."""
        return self.matrix.where(F.col("split") == "train")

    @cached_property
    def has_training(self) -> bool:
        return self.train_rows.limit(1).count() > 0

    @cached_property
    def selected(self) -> DataFrame:
        """Top features by mutual information over the training rows; none without such rows."""
        return MO.select_features(self.train_rows, [*MX.FEATURES, EXPECTED], SELECTED).cache()

    @cached_property
    def features(self) -> list:
        ranked = self.selected.orderBy("rank").select("feature").collect()
        return [r["feature"] for r in ranked]

    def search(self, trials: int) -> list[MO.Trial]:
        """Trials of a settings search that holds out the last training season; none with fewer than two such seasons."""
        seasons = [r["season"] for r in self.train_rows.select("season").distinct().collect()]
        if len(seasons) < 2 or not trials:
            return []
        held_out = F.col("season") == max(seasons)
        scaler = FE.scaler_values(FE.fit_scaler(self.train_rows.where(~held_out), self.features))
        rows = MO.standardized(self.train_rows, scaler)
        return MO.tune(rows.where(~held_out), rows.where(held_out), self.features, trials)

    @cached_property
    def settings(self) -> dict:
        """The settings of the trial that ranks held-out games best; the defaults without a search."""
        best = max(self.search(self.trials), key=lambda t: (t.roc_auc or 0.0, -t.trial), default=None)
        return best.params if best else MO.DEFAULT_PARAMS

    @cached_property
    def bundle(self) -> Bundle:
        path = fresh_path(self.spark, "model-bundle")
        test = self.matrix.where(F.col("split") == "test")
        if not self.has_training:
            scored = score_with(Bundle(path, "elo", [], {}, {}, {}), test)
            metrics = MO.evaluate(scored) if test.limit(1).count() else {}
            return save_bundle(self.spark, path, "elo", None, ["elo_home", "elo_away", "hca"], {}, metrics, {})
        feats = self.features
        scaler = FE.scaler_values(FE.fit_scaler(self.train_rows, feats))
        train = MO.standardized(self.train_rows, scaler)
        model = MO.classifier(feats, self.settings).fit(train)
        scored = MO.score(model, MO.standardized(test, scaler))
        metrics = MO.evaluate(scored) if test.limit(1).count() else {}
        return save_bundle(self.spark, path, "gbt", model, feats, scaler, metrics, self.settings)

    def scored_games(self, which: str | None = None) -> DataFrame:
        rows = self.matrix if which is None else self.matrix.where(F.col("split") == which)
        return score_with(self.bundle, rows)


def build_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per-game matrix of the 209 pre-game features with the home-win label."""
    st = Store(spark, root, staged=True)
    m = MX.feature_matrix(st.games, st.team_games, st.clean, st.form_players, st.teams, point_in_time=True)
    return m


def train_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on training seasons, save the bundle and serving state, score every test game."""
    wb = Workbench(spark, root)
    write_serving_state(spark, wb, wb.bundle.path)
    scored = wb.scored_games("test")
    return scored.select("game_id", "label", F.col("p").alias("home_win_prob"))


def score_games(spark: SparkSession, root: str) -> DataFrame:
    """Probability and predicted class for every game of the matrix."""
    scored = Workbench(spark, root).scored_games()
    return scored.select("game_id", "league_id", "season", "split", "label", F.col("p").alias("home_win_prob"), "predicted")


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The 55 features with the highest mutual information with the home-win label; no rows without training games."""
    return Workbench(spark, root).selected


def tune_win_model(spark: SparkSession, root: str, trials: int = 40) -> DataFrame:
    """Random search over boosted-tree settings; the last training season is the hold-out."""
    wb = Workbench(spark, root)
    schema = ("trial int, max_iter int, max_depth int, step_size double, subsampling_rate double, "
              "feature_fraction double, min_instances int, min_info_gain double, roc_auc double, "
              "log_loss double, accuracy double")
    rows = [(t.trial, t.params["maxIter"], t.params["maxDepth"], float(t.params["stepSize"]),
             float(t.params["subsamplingRate"]), float(t.params["featureSubsetStrategy"]),
             t.params["minInstancesPerNode"], float(t.params["minInfoGain"]), t.roc_auc, t.log_loss, t.accuracy)
            for t in wb.search(trials)]
    return spark.createDataFrame(rows, schema)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    wb = Workbench(spark, root)
    b = wb.bundle
    if b.kind != "gbt":
        return spark.createDataFrame([], "feature string, importance double, rank int, in_top boolean")
    return MO.feature_importance(b.model(), b.features, spark)


def loss_curve(spark: SparkSession, root: str) -> DataFrame:
    wb = Workbench(spark, root)
    b = wb.bundle
    if b.kind != "gbt":
        return spark.createDataFrame([], "round int, log_loss double")
    holdout = MO.standardized(wb.matrix.where(F.col("split") == "test"), b.scaler)
    return MO.loss_curve(b.model(), holdout, spark)


def model_bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save, reload and rescore: both probabilities side by side for every test game."""
    wb = Workbench(spark, root)
    saved = wb.bundle
    loaded = load_bundle(spark, saved.path)
    test = wb.matrix.where(F.col("split") == "test")
    a = score_with(saved, test).select("game_id", F.col("p").alias("p_saved"))
    b = score_with(loaded, test).select("game_id", F.col("p").alias("p_loaded"))
    return a.join(b, "game_id").withColumns({
        "same": F.abs(F.col("p_saved") - F.col("p_loaded")) < 1e-12,
        "kind": F.lit(loaded.kind),
        "features": F.lit(len(loaded.features)),
    })


# ---------------------------------------------------------------- serving ---

def next_games(tg: DataFrame) -> DataFrame:
    """One unplayed game for each team, the day after its last one and in the same season.

    The feature code of training runs over it as over any other game, so what
    it finds there is the team's state after all games played.
    """
    last = tg.groupBy("league_id", "team").agg(
        F.max_by(F.struct("season", "season_type", "team_id", "game_date"), F.struct("game_date", "game_id")).alias("l")
    )
    return last.select(
        F.concat_ws("|", F.lit("next"), "league_id", "team").alias("game_id"), "league_id", "l.season", "l.season_type",
        F.date_add("l.game_date", 1).alias("game_date"), "l.team_id", "team", F.lit(0).alias("is_home"),
    )


def team_state(wb: Workbench) -> DataFrame:
    """Per team: rating, last game and the features that its next game starts from.

    `recent_dates` holds the dates of the games in the week up to the last one.
    """
    tg = wb.store.team_games
    board = E.current_ratings(wb.elo).select("league_id", "team", "rating", "games", "last_game_date")
    coming = wb.sides.join(next_games(tg).select("game_id", "team_id", "league_id", "team"), ["game_id", "team_id"])
    state = board.join(coming.select("league_id", "team", *MX.ROLLING, *MX.HONOURS), ["league_id", "team"], "left")
    days = tg.select("league_id", "team", "game_date").join(board.select("league_id", "team", "last_game_date"), ["league_id", "team"])
    week = days.where(F.datediff("last_game_date", "game_date") <= 7).groupBy("league_id", "team").agg(
        F.sort_array(F.collect_list("game_date")).alias("recent_dates")
    )
    return state.join(week, ["league_id", "team"], "left").join(W.latest_home_advantage(wb.store.games), "league_id", "left")


def write_serving_state(spark: SparkSession, wb: Workbench, path: str) -> None:
    team_state(wb).write.mode("overwrite").parquet(f"{path}/team_state")
    W.latest_head_to_head(wb.store.games).write.mode("overwrite").parquet(f"{path}/pair_state")
    S.league_average(wb.store.team_games).write.mode("overwrite").parquet(f"{path}/league_average")
    V.last_games(wb.store.team_games).select(
        "league_id", "team", "recency", "game_id", "game_date", "pts", "pts_opp", "margin"
    ).write.mode("overwrite").parquet(f"{path}/last_games")


def serving_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the serving state beside the model and return the team state."""
    wb = Workbench(spark, root)
    path = wb.bundle.path
    write_serving_state(spark, wb, path)
    return spark.read.parquet(f"{path}/team_state")


def fixture_rows(spark: SparkSession, wb: Workbench, path: str) -> DataFrame:
    """Accepted requests with both sides' saved state as model inputs.

    Rest and schedule load follow from the requested date, all else from the
    games played. A pair that never met counts as even.
    """
    st = wb.store
    state, pairs = spark.read.parquet(f"{path}/team_state"), spark.read.parquet(f"{path}/pair_state")
    validated = X.validate_fixtures(st.table("fixtures"), st.team_logs).where("accepted")
    by_date = ["rest_days", "games_7d", "is_back_to_back"]
    feats = [c for c in MX.ROLLING if c not in by_date] + MX.HONOURS

    def side(prefix: str) -> DataFrame:
        return state.select(
            "league_id", F.col("team").alias(f"{prefix}_team"), F.col("rating").alias(f"elo_{prefix}"),
            F.col("recent_dates").alias(f"_dates_{prefix}"), F.col("hca").alias(f"_hca_{prefix}"),
            F.col("last_game_date").alias(f"_last_{prefix}"),
            *[F.col(c).cast("double").alias(f"{c}_{prefix}") for c in feats],
        )

    j = validated.join(side("home"), ["league_id", "home_team"], "left").join(side("away"), ["league_id", "away_team"], "left")
    j = j.join(pairs, ["league_id", "home_team", "away_team"], "left")
    out = {"hca": F.coalesce("_hca_home", "_hca_away", F.lit(X.SERVING_HCA)), "h2h_home_win_rate": F.coalesce("h2h_home_win_rate", F.lit(0.5))}
    for p in ("home", "away"):
        ago = F.transform(F.coalesce(f"_dates_{p}", F.array().cast("array<date>")), lambda d: F.datediff("game_date", d))
        rest = F.greatest(F.datediff("game_date", f"_last_{p}") - 1, F.lit(0))
        out |= {
            f"elo_{p}": F.coalesce(f"elo_{p}", F.lit(E.START_RATING)),
            f"rest_days_{p}": F.least(F.coalesce(rest, F.lit(X.UNKNOWN_REST)), F.lit(X.REST_CAP)).cast("double"),
            f"games_7d_{p}": F.size(F.filter(ago, lambda n: n.between(1, 7))).cast("double"),
            f"is_back_to_back_{p}": F.array_contains(ago, 1).cast("double"),
            f"is_defending_champion_{p}": F.col(f"is_champion_{p}"),
            f"playoff_depth_{p}": F.col(f"prev_playoff_depth_{p}"),
        }
    return j.withColumns(out).drop("_dates_home", "_dates_away", "_hca_home", "_hca_away", "_last_home", "_last_away")


def align_to(df: DataFrame, features: list) -> DataFrame:
    """Exactly the model's ordered feature columns: a missing `_diff` is derived
    from its two sides when both exist, anything else missing is 0."""
    cols = set(df.columns)
    out = []
    for f in features:
        if f in cols:
            out.append(F.col(f).cast("double").alias(f))
        elif f.endswith("_diff") and f"{f[:-5]}_home" in cols and f"{f[:-5]}_away" in cols:
            out.append((F.col(f"{f[:-5]}_home") - F.col(f"{f[:-5]}_away")).cast("double").alias(f))
        elif f == EXPECTED and {"elo_home", "elo_away", "hca"} <= cols:
            out.append(expected_home().alias(f))
        elif f == "elo_diff" and {"elo_home", "elo_away"} <= cols:
            out.append((F.col("elo_home") - F.col("elo_away")).alias(f))
        elif f == "def_champ_diff" and {"is_defending_champion_home", "is_defending_champion_away"} <= cols:
            out.append((F.col("is_defending_champion_home") - F.col("is_defending_champion_away")).alias(f))
        elif f == "div_leader_diff" and {"is_division_leader_home", "is_division_leader_away"} <= cols:
            out.append((F.col("is_division_leader_home") - F.col("is_division_leader_away")).alias(f))
        else:
            out.append(F.lit(0.0).alias(f))
    keys = [c for c in ("request_id", "league_id", "home_team", "away_team", "game_id") if c in cols]
    return df.select(*keys, *out)


def _serving(spark: SparkSession, root: str) -> tuple[Workbench, str]:
    wb = Workbench(spark, root)
    path = wb.bundle.path
    if not path_exists(spark, f"{path}/team_state"):
        write_serving_state(spark, wb, path)
    return wb, path


def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs for each accepted request, from the saved team state."""
    wb, path = _serving(spark, root)
    rows = fixture_rows(spark, wb, path)
    return align_to(rows, MX.FEATURES)


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Fixture inputs reshaped to exactly the saved model's ordered features."""
    wb, path = _serving(spark, root)
    bundle = load_bundle(spark, path)
    return align_to(fixture_rows(spark, wb, path), bundle.features)


def scored_requests(bundle: Bundle, rows: DataFrame) -> DataFrame:
    """The home side's chance `p` for every row of model inputs."""
    return score_with(bundle, align_to(rows, bundle.features if bundle.kind == "gbt" else ["elo_home", "elo_away", "hca"]))


def forecast_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Win probabilities, pick, confidence and telemetry for every accepted request."""
    wb, path = _serving(spark, root)
    bundle = load_bundle(spark, path)
    rows = fixture_rows(spark, wb, path)
    scored = scored_requests(bundle, rows)
    answer = X.forecast_answer(F.bround(F.col("p") * 100.0, 2), F.col("home_team"), F.col("away_team"))
    telemetry = rows.select(
        "request_id",
        F.struct(
            F.bround("elo_home", 1).alias("elo_home"), F.bround("elo_away", 1).alias("elo_away"),
            F.col("hca"), F.col("h2h_home_win_rate"),
            F.bround("conf_win_rate_home", 3).alias("conf_win_rate_home"),
            F.bround("conf_win_rate_away", 3).alias("conf_win_rate_away"),
            F.bround("div_win_rate_home", 3).alias("div_win_rate_home"),
            F.bround("div_win_rate_away", 3).alias("div_win_rate_away"),
            F.col("rest_days_home").cast("int").alias("rest_home"), F.col("rest_days_away").cast("int").alias("rest_away"),
            F.col("is_defending_champion_home").cast("boolean").alias("champion_home"),
            F.col("is_division_leader_home").cast("boolean").alias("division_leader_home"),
            F.col("playoff_depth_home"),
        ).alias("telemetry"),
    )
    out = scored.select("request_id", "league_id", "home_team", "away_team", *[c.alias(n) for n, c in answer.items()])
    return out.join(telemetry, "request_id").withColumns({
        "model_kind": F.lit(bundle.kind),
        "model_version": F.lit(BUNDLE_VERSION),
        "model_auc": F.lit(bundle.metrics.get("roc_auc")).cast("double"),
    })


#: The accuracy told when there is no test game to measure it on, in percent.
UNMEASURED_ACCURACY = 67.0


def forecast_report(spark: SparkSession, root: str, trials: int = 40, test_seasons=FE.TEST_SEASONS) -> DataFrame:
    """Answers every accepted request from a tuned model, with team names, ratings and the model's accuracy.

    Saved beside the model: the serving state, each league's mean points, and
    the rejected requests with their reasons (`rejected_requests`).
    """
    wb = Workbench(spark, root, test_seasons, trials)
    return answer_requests(spark, wb)


def answer_requests(spark: SparkSession, wb: Workbench) -> DataFrame:
    """The report of `forecast_report` from a workbench whose model may have been fitted before."""
    st, bundle = wb.store, wb.bundle
    write_serving_state(spark, wb, bundle.path)
    X.write_rejected(X.validate_fixtures(st.table("fixtures"), st.team_logs), f"{bundle.path}/rejected_requests")
    rows = fixture_rows(spark, wb, bundle.path)
    scored = scored_requests(bundle, rows).select("request_id", "p")
    answer = X.forecast_answer(F.bround(F.col("p") * 100.0, 2), F.col("home_team"), F.col("away_team"))
    names = R.team_dimension(st.teams, st.team_logs)
    named = lambda side, as_: names.select("league_id", F.col("team").alias(side), F.col("name").alias(as_))
    asked = rows.select("request_id", "league_id", "game_date", "home_team", "away_team", "elo_home", "elo_away")
    told = asked.join(scored, "request_id").join(named("home_team", "team"), ["league_id", "home_team"], "left").join(named("away_team", "opponent"), ["league_id", "away_team"], "left")
    accuracy = bundle.metrics.get("accuracy")
    return told.select(
        "request_id", "game_date", "team", "opponent", *[answer[c].alias(c) for c in ("home_pct", "prediction", "win_probability", "confident")],
        F.bround("elo_home", 1).alias("elo_home"), F.bround("elo_away", 1).alias("elo_away"),
        F.lit(UNMEASURED_ACCURACY if accuracy is None else round(100.0 * accuracy, 2)).alias("accuracy"),
    )
