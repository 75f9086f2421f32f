"""Accuracy metrics that compare predictions with the true labels.

Totals are always keyed by label, never by the label's rank within a batch. Ranking ties are broken
by label in ascending order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    lead,
    lit,
    nth_value,
    posexplode,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
)

from flowsentry.functions.numbers import percent, percent_text
from flowsentry.functions.times import (
    HOUR,
    WINDOW_SECONDS,
    seconds_to_date,
    to_epoch_seconds,
    period_start,
    seconds_to_timestamp,
)
from flowsentry.functions.verdicts import (
    is_attack,
    is_correct,
    has_known_attack_label,
    predicted_label,
)
from flowsentry.operators.events import (
    filter_valid_time,
    filter_to_servers,
    event_window_start,
)
from flowsentry.operators.merging import sum_per_key
from flowsentry.operators.ordering import running_totals, cumulative_window
from flowsentry.schemas import Classes, Servers
from flowsentry.storage.scratch import materialize

NUM_TOP_CLASSES = 6

# The accuracy table has a percentage and a total for each top class, then for all of them combined.
PERCENT_COLUMNS = tuple(f"a{rank}" for rank in range(1, NUM_TOP_CLASSES + 2))
TOTAL_COLUMNS = tuple(f"t{rank}" for rank in range(1, NUM_TOP_CLASSES + 2))

_MIN_HOUR_SENTINEL = -(2**62)


def with_predicted_label(flows: DataFrame, classes: Classes) -> DataFrame:
    """Add ``predicted_label`` from the class mapping, as required by the other operators here."""
    return flows.withColumn("predicted_label", predicted_label(classes))


def class_totals(predictions: DataFrame, *group_cols: Column) -> DataFrame:
    """Count ``flows`` and ``correct`` predictions per true label, excluding unlabelled flows."""
    return (
        predictions.where(col("flow_label").isNotNull())
        .groupBy("flow_label", *group_cols)
        .agg(count("*").alias("flows"), count_if(is_correct()).alias("correct"))
    )


def _select_top_classes(totals: DataFrame, metric: str = "flows") -> DataFrame:
    return totals.orderBy(desc(metric), "flow_label").limit(NUM_TOP_CLASSES)


def _collect_leaderboard() -> Column:
    """Collect classes into an array sorted by rank. Callers must first filter to the top six."""
    entry = struct((-col("flows")).alias("place"), "flow_label", "flows", "correct")
    return sort_array(collect_list(entry)).alias("board")


def build_leaderboard(totals: DataFrame) -> DataFrame:
    """Return one row whose ``board`` holds the top six labels of :func:`class_totals` by flows."""
    return _select_top_classes(totals).agg(_collect_leaderboard())


def _leaderboard_sum(metric: str) -> Column:
    return aggregate(f"board.{metric}", lit(0).cast("long"), lambda acc, x: acc + x)


def accuracy_columns() -> list[Column]:
    """Flatten ``board`` into the accuracy table's columns; unfilled ranks are null."""
    flows, correct = (
        [
            *(get(f"board.{metric}", index) for index in range(NUM_TOP_CLASSES)),
            _leaderboard_sum(metric),
        ]
        for metric in ("flows", "correct")
    )
    values = [*map(percent_text, correct, flows), *flows]
    return [
        value.alias(name)
        for value, name in zip(values, PERCENT_COLUMNS + TOTAL_COLUMNS)
    ]


def format_accuracy_panel(totals: DataFrame) -> DataFrame:
    """Build the dashboard table: a column per top class, with name, accuracy and total rows."""
    top_classes = [get("board", index) for index in range(NUM_TOP_CLASSES)]
    rows = {
        "Traffic Class": [entry["flow_label"] for entry in top_classes],
        "Accuracy": [
            percent_text(entry["correct"], entry["flows"]) for entry in top_classes
        ],
        "Total": [entry["flows"].cast("string") for entry in top_classes],
    }
    cells = [cell for name, row in rows.items() for cell in (lit(name), *row)]
    column_names = [
        "row_name",
        *(f"class_{rank}" for rank in range(1, NUM_TOP_CLASSES + 1)),
    ]
    return build_leaderboard(totals).select(
        stack(lit(len(rows)), *cells).alias(*column_names)
    )


def with_accuracy_and_rank(totals: DataFrame) -> DataFrame:
    """Add ``accuracy_pct`` to every label and ``top_rank`` to the six with the most flows."""
    top_labels = build_leaderboard(totals).select("board.flow_label").scalar()
    rank = array_position(top_labels, col("flow_label")).cast("int")
    return totals.withColumns(
        {"accuracy_pct": percent(col("correct"), col("flows")), "top_rank": rank}
    ).withColumn("top_rank", when(col("top_rank") > 0, col("top_rank")))


def rank_top_classes(totals: DataFrame) -> DataFrame:
    """Return the labels in the top six by flows or by correct predictions, with both ranks.

    Each candidate (at most twelve) is ranked by counting the labels ahead of it. This avoids a
    single-task sort, even when dirty input has many distinct labels.
    """
    totals = materialize(totals)
    candidates = (
        _select_top_classes(totals)
        .union(_select_top_classes(totals, "correct"))
        .agg(collect_set(struct("flow_label", "flows", "correct")))
    )

    def rank_by(metric: str) -> Column:
        value = col(f"leader.{metric}")
        other_value = col(metric)
        sorts_first = col("flow_label") <= col("leader.flow_label")
        return count_if(
            (other_value > value) | ((other_value == value) & sorts_first)
        ).cast("int")

    return (
        totals.withColumn("chosen", candidates.scalar())
        .withColumn("leader", explode_outer("chosen"))
        .groupBy("leader")
        .agg(
            rank_by("flows").alias("flows_rank"),
            rank_by("correct").alias("correct_rank"),
        )
        .select("leader.*", "flows_rank", "correct_rank")
        .withColumn("accuracy_pct", percent(col("correct"), col("flows")))
    )


def overall_accuracy(totals: DataFrame) -> DataFrame:
    """Compute accuracy over all labels and over the top six, plus the majority-class baseline."""
    top_classes = _select_top_classes(totals).withColumnsRenamed(
        {"flows": "top_flows", "correct": "top_correct"}
    )
    count_cols = ("flows", "correct", "top_flows", "top_correct")
    return (
        totals.unionByName(top_classes, allowMissingColumns=True)
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            F.max("top_flows").alias("majority"),
        )
        .select(
            "flows",
            "correct",
            try_divide("correct", "flows").alias("accuracy"),
            "top_flows",
            "top_correct",
            try_divide("top_correct", "top_flows").alias("top_accuracy"),
            try_divide("majority", "flows").alias("majority_share"),
        )
    )


def compute_running_accuracy(
    predictions: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute each label's running totals and accuracy for every event-time window it appears in."""
    cumulative_totals = running_totals(
        materialize(
            class_totals(
                filter_valid_time(predictions), event_window_start(window_seconds)
            )
        ),
        keys=["flow_label"],
        block=period_start(col("window"), HOUR),
        order=["window"],
        totals={"running_flows": col("flows"), "running_correct": col("correct")},
    )
    return cumulative_totals.select(
        "flow_label",
        seconds_to_timestamp(col("window")).alias("window_start"),
        "flows",
        "correct",
        "running_flows",
        "running_correct",
        (col("running_correct") / col("running_flows")).alias("running_accuracy"),
    )


def _compute_hourly_running_totals(counts: DataFrame) -> DataFrame:
    """Compute each label's opening and closing totals, forward-filled over hours with writes."""
    hours = counts.select("hour").distinct()
    hour_index = hours.select(
        "hour",
        row_number().over(Window.orderBy("hour")).alias("place"),
        count("*").over(Window.partitionBy()).alias("hours"),
    )
    label_window = Window.partitionBy("flow_label").orderBy("hour")
    cumulative_totals = (
        sum_per_key(
            counts.dropna(subset="flow_label").drop("batch"), ["flow_label", "hour"]
        )
        .join(hour_index, "hour")
        .select(
            "flow_label",
            "flows",
            "correct",
            F.sum("flows").over(cumulative_window(label_window)).alias("closing_flows"),
            F.sum("correct")
            .over(cumulative_window(label_window))
            .alias("closing_correct"),
            col("place").alias("since"),
            coalesce(lead("place").over(label_window) - 1, "hours").alias("until"),
        )
    )
    is_active = col("place") == col("since")

    def compute_opening_total(metric: str) -> Column:
        increment = when(is_active, col(metric)).otherwise(0)
        return (col(f"closing_{metric}") - increment).alias(f"opening_{metric}")

    return (
        cumulative_totals.withColumn("place", explode(sequence("since", "until")))
        .join(hour_index, "place")
        .select(
            "hour",
            "flow_label",
            is_active.alias("active"),
            compute_opening_total("flows"),
            compute_opening_total("correct"),
            "closing_flows",
            "closing_correct",
        )
    )


def _build_period_leaderboards(totals: DataFrame, period_col: str) -> DataFrame:
    """Build a ``board`` of the top six labels by flow count for each period that has flows."""
    rank_window = Window.partitionBy(period_col).orderBy(desc("flows"), "flow_label")
    return (
        totals.where(col("flows") > 0)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= NUM_TOP_CLASSES)
        .groupBy(period_col)
        .agg(_collect_leaderboard())
    )


def build_hourly_leaderboards(
    initial_totals: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return the ``board`` after applying each ``hour`` of deltas to the totals; null if empty."""
    counts = deltas.unionByName(
        initial_totals.withColumn("hour", lit(_MIN_HOUR_SENTINEL))
    )
    closing_totals = _compute_hourly_running_totals(counts).withColumnsRenamed(
        {"closing_flows": "flows", "closing_correct": "correct"}
    )
    return (
        deltas.select("hour")
        .distinct()
        .join(_build_period_leaderboards(closing_totals, "hour"), "hour", "left")
    )


def explode_leaderboards(leaderboards: DataFrame) -> DataFrame:
    """Explode :func:`build_hourly_leaderboards` output into one row per hour and top label."""
    return leaderboards.select(
        "hour", posexplode("board").alias("nth", "leader")
    ).select(
        seconds_to_timestamp(col("hour") + HOUR).alias("hour_end"),
        (col("nth") + 1).alias("label_rank"),
        "leader.flow_label",
        col("leader.flows").alias("stored"),
        "leader.correct",
        percent(col("leader.correct"), col("leader.flows")).alias("accuracy_pct"),
    )


def _find_leaderboard_candidates(hourly_totals: DataFrame) -> DataFrame:
    """Return the labels that start each hour in the top six or could enter it during that hour."""
    rank_window = Window.partitionBy("hour").orderBy(
        desc("opening_flows"), "flow_label"
    )
    full_hour_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff = coalesce(
        nth_value("opening_flows", NUM_TOP_CLASSES).over(full_hour_window), lit(0)
    )
    is_candidate = (row_number().over(rank_window) <= NUM_TOP_CLASSES) | (
        col("active") & (col("closing_flows") >= cutoff)
    )
    return (
        hourly_totals.withColumn("contends", is_candidate)
        .where("contends")
        .select("hour", "flow_label", "opening_flows", "opening_correct")
    )


def compute_accuracy_history(
    predictions: DataFrame, batch_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute a snapshot of the accuracy table after each batch of writes.

    Only an hour's few leaderboard candidates are joined to its batches, which avoids a cross join
    of all labels and all batches.
    """
    batch_start = period_start(
        to_epoch_seconds(col("written_at")), batch_seconds
    ).alias("batch")
    counts = materialize(
        class_totals(predictions, batch_start).withColumn(
            "hour", period_start(col("batch"), HOUR)
        )
    )
    hour_window = cumulative_window(
        Window.partitionBy("hour", "flow_label").orderBy("batch")
    )
    running_total_cols = {
        metric: col(f"opening_{metric}")
        + coalesce(F.sum(metric).over(hour_window), lit(0))
        for metric in ("flows", "correct")
    }
    totals = (
        counts.select("hour", "batch")
        .distinct()
        .join(
            _find_leaderboard_candidates(_compute_hourly_running_totals(counts)), "hour"
        )
        .join(counts, ["hour", "batch", "flow_label"], "left")
        .withColumns(running_total_cols)
    )
    batch_end = seconds_to_timestamp(col("batch") + batch_seconds).alias("batch_end")
    return _build_period_leaderboards(totals, "batch").select(
        batch_end, *accuracy_columns()
    )


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count flows per true and predicted label, with their shares of the row and column totals."""

    def compute_share(label_col: str) -> Column:
        return col("flows") / F.sum("flows").over(Window.partitionBy(label_col))

    return (
        predictions.groupBy("flow_label", "predicted_label")
        .agg(count("*").alias("flows"))
        .withColumn("share_of_label", compute_share("flow_label"))
        .withColumn("share_of_predicted", compute_share("predicted_label"))
    )


def compute_daily_precision_recall(
    predictions: DataFrame, classes: Classes
) -> DataFrame:
    """Compute precision, recall, F1 and the previous day's recall per class and write date."""
    is_actual = col("flow_label") == col("class_name")
    is_predicted = col("predicted_label") == col("class_name")
    conditions = {
        "actual": is_actual,
        "predicted": is_predicted,
        "correct": is_actual & is_predicted,
    }
    previous_day_window = (
        Window.partitionBy("class_name")
        .orderBy(unix_date("written_date"))
        .rangeBetween(-1, -1)
    )
    return (
        predictions.where(col("flow_label").isNotNull())
        .withColumn("written_date", col("written_at").cast("date"))
        .groupBy("written_date", "flow_label", "predicted_label")
        .count()
        .withColumn("class_name", explode(lit(list(classes.values()))))
        .groupBy("written_date", "class_name")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumns(
            {
                "class_precision": try_divide("correct", "predicted"),
                "class_recall": try_divide("correct", "actual"),
                "f1": try_divide(col("correct") * 2, col("actual") + col("predicted")),
            }
        )
        .withColumn("previous_recall", F.max("class_recall").over(previous_day_window))
    )


def detection_quality(
    flows: DataFrame, servers: Servers, classes: Classes
) -> DataFrame:
    """Compute binary detection metrics per server and day, regardless of the attack class.

    Flows with an unknown label or no prediction are counted only as ``unjudged``.
    """
    is_actual_attack = col("hostile")
    is_predicted_attack = is_attack()
    true_positives = col("caught")
    false_positives = col("false_alarms")
    return (
        filter_valid_time(filter_to_servers(flows, servers))
        .withColumn("hostile", has_known_attack_label(classes))
        .groupBy(
            col("dst_ip").alias("server_ip"),
            seconds_to_date(col("second")).alias("event_date"),
        )
        .agg(
            count_if(is_actual_attack & is_predicted_attack).alias("caught"),
            count_if(is_actual_attack & ~is_predicted_attack).alias("missed"),
            count_if(~is_actual_attack & is_predicted_attack).alias("false_alarms"),
            count_if(~is_actual_attack & ~is_predicted_attack).alias("passed"),
            count_if(is_actual_attack.isNull() | is_predicted_attack.isNull()).alias(
                "unjudged"
            ),
        )
        .withColumns(
            {
                "detection_rate": try_divide(
                    true_positives, true_positives + col("missed")
                ),
                "false_alarm_rate": try_divide(
                    false_positives, false_positives + col("passed")
                ),
            }
        )
    )
