"""Logistic regression studies: converged coefficients and models per year, horizon or economy."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import predict_label, squared_error
from warnpanel.functions.columns import array_literal
from warnpanel.models.logistic_table import fitted_probability, build_model_lookup
from warnpanel.models.per_group import fit_per_group
from warnpanel.models.per_label import fit_per_label
from warnpanel.operators.joins import LookupTable, shuffled
from warnpanel.operators.monthly import FlagLookup
from warnpanel.operators.ranking import roc_areas
from warnpanel.operators.split import number_and_split, split_by_time
from warnpanel.plans.inputs import AREA_DATE_KEY
from warnpanel.plans.training.dataset import TrainingSet
from warnpanel.plans.training.splits import TIME_ORDER, read_samples
from warnpanel.schema import HORIZON, TARGET
from warnpanel.session import run_concurrently, create_local_dataframe
from warnpanel.sources.storage import (
    join_path,
    materialize,
    output_folder,
    store_parquet,
    write_report,
)

FORECAST_HORIZONS = (0, 3, 6, 12)
# L2 penalty (multiplies the sum of squared coefficients); gives even tiny economies a unique fit.
ECONOMY_PENALTY = 0.01


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic regression to convergence and return each term's log-odds coefficient.

    Each indicator's ``coefficient`` is per ``std_dev``, so it is comparable across units. The
    report lists the iteration count and convergence status. The fit never converges if the classes
    are separable.
    """
    split = split_by_time(read_samples(spark, data_dir), TIME_ORDER)
    if not split.train_rows:
        raise ValueError("There are no training rows to fit a model on.")
    dataset = TrainingSet.read(spark, data_dir, spread=True)
    model = fit_per_label(dataset.packed.filter(split.is_train), [F.col(TARGET)])
    iterations, converged = model.select("iterations", "converged").first()
    folder = output_folder(spark, output_dir, "logistic_coefficients")
    write_report(
        spark, folder, [f"iterations: {iterations}", f"converged: {converged}"]
    )
    terms = model.select(
        array_literal([*dataset.names, "intercept"], "array<string>").alias("term"),
        F.col("std_devs").alias("std_dev"),
        F.array_append("coefficients", F.col("intercept")).alias("coefficient"),
    )
    return terms.select(F.inline(F.arrays_zip(*terms.columns)))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic regression on each year, training only on outcomes known before it.

    A target is known three months after its observation date, so each training window ends in
    September of the previous year. Years whose training data lacks either class are skipped.
    """
    counts_by_year = dict(
        read_samples(spark, data_dir).groupBy(F.year("date")).count().collect()
    )
    years = sorted(counts_by_year)
    total_rows = sum(counts_by_year.values())
    dataset = TrainingSet.read(spark, data_dir, spread=True)
    outcome_year = F.year(F.add_months("date", HORIZON))
    labels = [F.when(outcome_year < year, F.col(TARGET)) for year in years]
    models = (
        fit_per_label(dataset.packed, labels)
        .filter(_has_both_classes())
        .withColumn(
            "year",
            F.get(array_literal(years, "array<int>"), F.col("model_id").cast("int")),
        )
    )
    test_df = build_model_lookup(models, "year", len(dataset.names)).join_to(
        dataset.packed.withColumn("year", F.year("date")), dataset.ids
    )
    scored_df = materialize(
        test_df.select(
            "year", "train_rows", TARGET, fitted_probability().alias("prob_recession")
        )
    )
    brier_df = scored_df.groupBy("year", "train_rows").agg(
        F.avg(squared_error()).alias("brier")
    )
    auc_df = roc_areas(scored_df, ["year"], "prob_recession", TARGET, total_rows)
    metrics = brier_df.join(shuffled(auc_df), "year")
    return metrics.select("year", "train_rows", *_test_counts(), "auc", "brier")


def compare_forecast_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the same logistic regression for 0, 3, 6 and 12 months ahead and compare test ROC AUC.

    A row's label is its area's ``recession`` flag that many calendar months later. Each horizon's
    labelled rows are split 80/20 separately; ``auc`` is null unless both splits have both classes.
    """
    samples = read_samples(spark, data_dir)
    flags = (
        samples.filter(F.col("recession").isin(0, 1))
        .groupBy(*AREA_DATE_KEY)
        .agg(F.max_by("recession", "sample_id").alias("recession"))
    )
    flag_lookup = FlagLookup(flags, FORECAST_HORIZONS)
    labels = [F.col("flags")[index] for index in range(len(FORECAST_HORIZONS))]
    labelled_keys = materialize(
        flag_lookup.join_to(samples, ["sample_id"]).select(*TIME_ORDER, "flags")
    )
    splits = run_concurrently(
        spark,
        *(
            partial(split_by_time, labelled_keys.filter(label.isNotNull()), TIME_ORDER)
            for label in labels
        ),
    )

    dataset = TrainingSet.read(spark, data_dir, spread=True)
    # Filter to each period before joining, so any shuffle moves only that period's rows.
    train_period = dataset.packed.filter(
        reduce(or_, (split.is_train for split in splits))
    )
    test_period = dataset.packed.filter(
        reduce(or_, (~split.is_train for split in splits))
    )
    train_df, test_df = (
        flag_lookup.join_to(period, dataset.ids)
        for period in (train_period, test_period)
    )
    train_labels = [
        F.when(split.is_train, label) for split, label in zip(splits, labels)
    ]
    test_labels = [
        F.when(~split.is_train, label) for split, label in zip(splits, labels)
    ]
    models = fit_per_label(train_df, train_labels)
    exploded_test_df = test_df.select(
        *dataset.ids,
        "indicators",
        F.posexplode(F.array(*test_labels)).alias("model_id", "label"),
    ).filter(F.col("label").isNotNull())
    model_lookup = build_model_lookup(
        models.filter(_has_both_classes()), "model_id", len(dataset.names)
    )
    scored_df = materialize(
        model_lookup.join_to(exploded_test_df, dataset.ids, "left").select(
            "model_id",
            "label",
            F.col("intercept").isNotNull().alias("fitted"),
            fitted_probability().alias("probability"),
        )
    )

    test_row_count = sum(split.test_rows for split in splits)
    auc_df = roc_areas(
        scored_df, ["model_id", "fitted"], "probability", "label", test_row_count
    )
    horizons = create_local_dataframe(
        spark,
        [
            (index, FORECAST_HORIZONS[index], split.train_rows)
            for index, split in enumerate(splits)
        ],
        "model_id INT, months_ahead INT, train_rows BIGINT",
    )
    auc = F.when(F.col("fitted"), F.col("auc")).alias("auc")
    metrics = horizons.join(shuffled(auc_df), "model_id", "left")
    return metrics.select("months_ahead", "train_rows", *_test_counts(), auc)


def models_by_economy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a lightly regularised logistic model per economy and score the last 20% of its rows.

    Each economy's coefficients, imputation values and standard deviations are written to
    ``economy_models/``. An economy with a single row has no training data and gets null forecasts.
    """
    numbered_df = number_and_split(
        read_samples(spark, data_dir), ["economy_id"], TIME_ORDER
    )
    split_boundaries = numbered_df.filter(
        F.col("row_no") == F.col("train_rows") + 1
    ).select(
        "economy_id",
        F.struct(*TIME_ORDER).alias("first_test"),
        F.col("train_rows").alias("group_rows"),
    )
    dataset = TrainingSet.read(spark, data_dir)
    samples = LookupTable(split_boundaries, ["economy_id"]).join_to(
        dataset.packed, dataset.ids
    )
    is_train = F.struct(*TIME_ORDER) < F.col("first_test")
    train_df = samples.filter(is_train).select(
        F.col("economy_id").alias("model_id"),
        F.col("sample_id").alias("row_id"),
        "group_rows",
        "indicators",
        F.col(TARGET).alias("label"),
    )
    fitted_models = fit_per_group(train_df, len(dataset.names), ECONOMY_PENALTY)
    folder = output_folder(spark, output_dir, "models_by_economy")
    models = store_parquet(
        fitted_models.withColumnRenamed("model_id", "economy_id"),
        join_path(folder, "economy_models"),
    )
    return (
        build_model_lookup(models, "economy_id", len(dataset.names))
        .join_to(samples.filter(~is_train), dataset.ids, "left")
        .withColumn("prob_recession", fitted_probability())
        .withColumn("prediction", predict_label(F.col("prob_recession")))
        .select(
            "sample_id", "economy_id", "date", TARGET, "prediction", "prob_recession"
        )
    )


def _has_both_classes() -> Column:
    return F.col("train_positives").between(1, F.col("train_rows") - 1)


def _test_counts() -> list[Column]:
    return [
        F.zeroifnull(F.col("positives") + F.col("negatives")).alias("test_rows"),
        F.zeroifnull("positives").alias("test_positives"),
    ]
