"""Leads from incidents to their causes, and measures for setting up alerts.

Each function takes enriched events.  Keys compare as exact text and a null
key is a group of its own unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.measures import finite, rate_half_up
from loglens.operators.incidents import incidents, message_signature
from loglens.operators.keys import join_on_keys
from loglens.session import work_root

THRESHOLD_PERCENTS = tuple(range(10, 101, 10))
MIN_EVENTS = (1, 5, 20, 100)


def alert_rule_backtest(events: DataFrame, threshold_percents: Sequence[int] = THRESHOLD_PERCENTS,
                        min_events: Sequence[int] = MIN_EVENTS) -> DataFrame:
    """What each alert rule would have reported over all one-minute service windows.

    A rule alerts when a window's error rate and events reach its two limits.
    Windows are counted by the limits they reach before they meet the rules,
    so the rules cost nothing that grows with the events.
    """
    minutes = (events.where(F.col("event_time").isNotNull())
               .groupBy(F.date_trunc("minute", "event_time").alias("minute"), "service_name")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("is_error").cast("long").alias("err"))
               .withColumn("rate", rate_half_up("err", "n")))
    reached = lambda value, limits: sum((F.col(value) >= F.lit(x)).cast("int") for x in sorted(limits))
    levels = minutes.select("minute", "service_name", "err", reached("rate", [x / 100 for x in threshold_percents]).alias("rate"),
                            reached("n", min_events).alias("n"))
    # A minute prolongs an incident of the rules that the minute before it reaches too.
    before = F.lag(F.struct("minute", "rate", "n")).over(Window.partitionBy("service_name").orderBy("minute"))
    levels = levels.withColumn("before", before)
    next_minute = F.unix_timestamp("minute") - F.unix_timestamp("before.minute") == 60
    counted = (levels.groupBy("service_name", "rate", "n",
                              F.when(next_minute, F.least("rate", "before.rate")).otherwise(-1).alias("joint_rate"),
                              F.when(next_minute, F.least("n", "before.n")).otherwise(-1).alias("joint_n"))
               .agg(F.count(F.lit(1)).alias("windows"), F.sum("err").alias("err")))
    rules = [(percent, least, i + 1, j + 1) for i, percent in enumerate(sorted(threshold_percents))
             for j, least in enumerate(sorted(min_events))]
    rules = events.sparkSession.createDataFrame(rules, "threshold_percent int, min_events int, rate_level int, n_level int")
    keys = ["threshold_percent", "min_events"]
    alerting = (F.col("rate") >= F.col("rate_level")) & (F.col("n") >= F.col("n_level"))
    prolonging = (F.col("joint_rate") >= F.col("rate_level")) & (F.col("joint_n") >= F.col("n_level"))
    found = (counted.join(F.broadcast(rules), alerting).groupBy(*keys, "service_name")
             .agg(F.sum("windows").alias("alerts"), F.sum("err").alias("err"),
                  F.sum(F.when(~prolonging, F.col("windows")).otherwise(0)).alias("incidents"))
             .groupBy(*keys)
             .agg(F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("services"),
                  F.sum("incidents").alias("incidents"), F.sum("err").alias("errors_covered")))
    all_errors = counted.agg(F.coalesce(F.sum("err"), F.lit(0)).alias("all_errors"))
    every = join_on_keys(rules.select(*keys).join(found, keys, "left").fillna(0), all_errors, [])
    share = F.coalesce(rate_half_up("errors_covered", "all_errors"), F.lit(0.0))
    return every.select(*keys, "alerts", "services", "incidents", "errors_covered", share.alias("covered_share"))


def host_peer_comparison(events: DataFrame) -> DataFrame:
    """How often a request of a host is slower than one of its service's other hosts.

    ``slower_share`` is the share of such pairs in which the host's latency is
    the greater, equal ones counting half.  No pair is built: a host's sum of
    ranks within its service tells it, since its pairs with itself always make
    half of their number.  Rows without a service, a host or a finite latency
    are left out, and so are hosts without peers.
    """
    work_root(events.sparkSession)
    latency = F.col("response_time_ms")
    known = events.where(F.col("service_name").isNotNull() & F.col("host").isNotNull() & finite(latency))
    own = (known.groupBy("service_name", "host", "response_time_ms").agg(F.count(F.lit(1)).alias("n"))
           .checkpoint(eager=True))
    # Latencies are ranked in slices of the whole order, so a large service is no single task.
    values = (own.groupBy("service_name", "response_time_ms").agg(F.sum("n").alias("equal"))
              .repartitionByRange("service_name", "response_time_ms")
              .withColumn("slice", F.spark_partition_id()).checkpoint(eager=True))
    up_to = Window.partitionBy("slice", "service_name").orderBy("response_time_ms")
    earlier = Window.partitionBy("service_name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (values.groupBy("slice", "service_name").agg(F.sum("equal").alias("rows"))
              .withColumn("below", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    ranked = (values.withColumn("reached", F.sum("equal").over(up_to)).join(slices, ["slice", "service_name"])
              # Twice the rows below plus the equal ones.
              .select("service_name", "response_time_ms",
                      (2 * (F.col("below") + F.col("reached")) - F.col("equal")).alias("place")))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    hosts = (own.join(ranked, ["service_name", "response_time_ms"]).groupBy("service_name", "host")
             .agg(F.sum("n").alias("requests"), F.sum(wide("n") * wide("place")).alias("places")))
    services = slices.groupBy("service_name").agg(F.sum("rows").alias("all_requests"))
    hosts = (hosts.join(services, "service_name")
             .withColumn("peer_requests", F.col("all_requests") - F.col("requests")).where("peer_requests > 0"))
    slower = F.col("places") - wide("requests") * wide("requests")
    pairs = 2 * wide("requests") * wide("peer_requests")
    return hosts.select("service_name", "host", "requests", "peer_requests",
                        rate_half_up(slower, pairs, digits=28).alias("slower_share"))


def incident_causes(events: DataFrame) -> DataFrame:
    """For each incident the host, status code and message that stand out among its errors.

    A value stands out by its share of the incident's errors less its share of
    the service's other errors.  Errors are counted per minute and value first.
    """
    work_root(events.sparkSession)
    fields = {"host": F.col("host"), "status_code": F.col("status_code").cast("string"), "signature": message_signature()}
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("field"), x.alias("value")) for name, x in fields.items()]))
    counted = (events.where((F.col("is_error") == 1) & F.col("event_time").isNotNull())
               .select("service_name", F.date_trunc("minute", "event_time").alias("minute"), values)
               .groupBy("service_name", "minute", "field", "value").agg(F.count(F.lit(1)).alias("n"))
               .checkpoint(eager=True))
    found = incidents(events).select("service_name", "started_at", "ended_at", F.col("errors").alias("incident_errors"))
    minutes = F.explode(F.sequence("started_at", F.col("ended_at") - F.expr("interval 1 minute"), F.expr("interval 1 minute")))
    minutes = found.select("service_name", "started_at", "incident_errors", minutes.alias("minute"))
    inside = (join_on_keys(counted, minutes, ["service_name", "minute"])
              .groupBy("service_name", "started_at", "incident_errors", "field", "value").agg(F.sum("n").alias("errors")))
    usual = counted.groupBy("service_name", "field", "value").agg(F.sum("n").alias("value_errors"))
    service = (usual.where("field = 'host'").groupBy("service_name").agg(F.sum("value_errors").alias("service_errors")))
    compared = join_on_keys(join_on_keys(inside, usual, ["service_name", "field", "value"]), service, ["service_name"])
    others = rate_half_up(F.col("value_errors") - F.col("errors"), F.col("service_errors") - F.col("incident_errors"))
    compared = (compared.withColumn("share", rate_half_up("errors", "incident_errors"))
                .withColumn("usual_share", F.coalesce(others, F.lit(0.0))))
    # Shares have four decimals, which doubles subtract with noise.
    excess = F.round((F.col("share") - F.col("usual_share")) * 10_000).cast("long")
    order = F.struct(-excess, -F.col("errors"), F.col("value").isNull(), "value")
    return (compared.groupBy("service_name", "started_at", "field")
            .agg(F.min_by(F.struct("value", "errors", "share", "usual_share"), order).alias("lead"))
            .select("service_name", "started_at", "field", "lead.*"))


def incident_cascades(events: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Ordered pairs of services in which incidents of one follow those of the other.

    ``usual_share`` is the share of all minutes that an incident of the second
    service follows in the same way, which is what chance gives.
    """
    work_root(events.sparkSession)
    starts = (incidents(events).select("service_name", (F.unix_timestamp("started_at") / 60).cast("long").alias("minute"))
              .checkpoint(eager=True))
    near = lambda first, last: F.explode(F.sequence(F.col("minute") + first, F.col("minute") + last))
    first = starts.select(F.col("service_name").alias("first_service"), F.col("minute").alias("started"), near(1, within_minutes).alias("minute"))
    following = first.join(starts.withColumnRenamed("service_name", "next_service"), "minute")
    followed = (following.where(~F.col("first_service").eqNullSafe(F.col("next_service")))
                .select("first_service", "next_service", "started").distinct()
                .groupBy("first_service", "next_service").agg(F.count(F.lit(1)).alias("followed")))
    span = starts.agg(F.min("minute").alias("earliest"), (F.max("minute") - F.min("minute") + 1).alias("all_minutes"))
    usual = (join_on_keys(starts.select("service_name", near(-within_minutes, -1).alias("minute")).distinct(), span, [])
             .where("minute >= earliest").groupBy(F.col("service_name").alias("next_service"), "all_minutes")
             .agg(F.count(F.lit(1)).alias("minutes")))
    own = starts.groupBy(F.col("service_name").alias("first_service")).agg(F.count(F.lit(1)).alias("incidents"))
    pairs = join_on_keys(join_on_keys(followed, own, ["first_service"]), usual, ["next_service"])
    return pairs.select("first_service", "next_service", "incidents", "followed",
                        rate_half_up("followed", "incidents").alias("follow_share"),
                        rate_half_up("minutes", "all_minutes").alias("usual_share"))
