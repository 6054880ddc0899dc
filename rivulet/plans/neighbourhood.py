"""Neighbourhood alert queries over the rich (already enriched) reading topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import codecs
from rivulet.operators import neighbourhood as nb
from rivulet.operators import peers
from rivulet.sources.tables import read_table


def rich_readings(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded rich readings; ``distinct=False`` leaves copies of a seq for a later shuffle to drop."""
    topic = read_table(spark, data_dir, "rich_messages")
    if distinct:
        return codecs.decoded_readings(topic)
    return codecs.good(codecs.decode_readings(topic)).drop("payload")


def neighborhood_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded rich reading with the moving average of its (cell, type)."""
    return nb.neighborhood_ewma(rich_readings(spark, data_dir, distinct=False))


def deviating_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than 10 away from their neighbourhood average."""
    averaged = nb.neighborhood_ewma(rich_readings(spark, data_dir, distinct=False))
    return nb.deviating_readings(averaged)


def deviation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deviating reading paired with the same sensor's next one within 15 minutes."""
    averaged = nb.neighborhood_ewma(rich_readings(spark, data_dir, distinct=False))
    pairs = nb.deviation_pairs(nb.deviating_readings(averaged))
    return pairs.drop("first_raw_value", "first_average")


def neighbor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts: a sensor deviates twice within 15 minutes from its cell's average, the second time by more."""
    return nb.neighbourhood_alerts(rich_readings(spark, data_dir, distinct=False))


def alerts_without_pooled_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``neighbor_job``, with the unlocated cell 999 left out before averaging."""
    return nb.neighbourhood_alerts(rich_readings(spark, data_dir, distinct=False), exclude_pooled_cell=True)


def sensor_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: how often it deviated and how many alerts it raised."""
    return nb.sensor_alert_summary(rich_readings(spark, data_dir, distinct=False))


def alert_tuning_job(spark: SparkSession, data_dir: str, alphas: tuple[float, ...] = (0.05, 0.1, 0.2),
                     thresholds: tuple[float, ...] = (5.0, 10.0, 20.0, 40.0)) -> DataFrame:
    """Fault detection replayed over the whole topic with several settings, counted per sensor type."""
    return nb.alerts_by_setting(rich_readings(spark, data_dir, distinct=False), list(alphas), list(thresholds))


def sensor_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that move away from their neighbours over days, too slowly to raise an alert."""
    return peers.sensor_drift(rich_readings(spark, data_dir))


def event_response_job(spark: SparkSession, data_dir: str, window_seconds: int = peers.WINDOW_SECONDS, threshold: float = peers.THRESHOLD) -> DataFrame:
    """Sensors that stay put when their cell moves, or move when it does not."""
    return peers.unlike_cell(rich_readings(spark, data_dir), window_seconds, threshold)


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rich reading with its sensor's ARIMA(1,1,0) forecast, flagged when far from it."""
    from rivulet.operators.forecast import arima_forecast as forecast

    return forecast(rich_readings(spark, data_dir))


def packets_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: enrich raw packets with their attribute updates, then raise neighbourhood alerts."""
    from rivulet.plans.enrichment import enrichment_job

    return nb.neighbourhood_alerts(enrichment_job(spark, data_dir), drop_copies=False)
