"""Jobs that derive run metrics from splits and samples, plus one job for each step of rep detection."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.models import efforts, reps, route, sensors
from stridelake.models.staging import with_int_seconds
from stridelake.operators import timeseries
from stridelake.plans.logbook import Logbook


def run_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's distance, pace and validity from laps, with no dependency on splits or samples."""
    return Logbook.open(spark, data_dir).runs


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's pacing metrics and negative-split flag from its full kilometre splits."""
    return Logbook.open(spark, data_dir).split_metrics


def sensor_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute time-weighted heart rate, time in zones and aerobic decoupling for each recorded run."""
    return Logbook.open(spark, data_dir, settings).sensor_metrics


def hr_zones(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each sample's heart-rate zone and duration in seconds, for colouring a run's trace."""
    zones_df = sensors.with_hr_zone(
        sensors.with_sample_duration(Logbook.open(spark, data_dir).samples),
        settings.hr_max,
    )
    return with_int_seconds(zones_df).select(
        "activity_id", "elapsed_s", "heart_rate_bpm", "sample_s", "hr_zone"
    )


def time_weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's time-weighted mean heart rate, speed and altitude, avoiding sampling-rate bias."""
    measures = ["heart_rate_bpm", "speed_m_s", "altitude_m"]
    return timeseries.time_weighted_avg(
        Logbook.open(spark, data_dir).samples, ["activity_id"], "elapsed_s", measures
    )


def distance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each recording's samples into 100 m buckets, including recordings with no matching run."""
    return route.distance_buckets(Logbook.open(spark, data_dir).samples)


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recorded run's distance, durations, heart rate and elevation gain from samples only."""
    return sensors.session_totals(Logbook.open(spark, data_dir).samples)


def splits_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive kilometre and mile splits from the sensor samples."""
    return route.build_splits_from_samples(Logbook.open(spark, data_dir).samples)


def smoothed_speed(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each sample's speed, smoothed to reduce GPS jitter."""
    return with_int_seconds(Logbook.open(spark, data_dir, settings).smoothed_speed)


def speed_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute each run's easy and fast speeds, and flag whether they differ enough to indicate a workout."""
    return efforts.compute_speed_thresholds(
        Logbook.open(spark, data_dir, settings).smoothed_speed, settings.reps
    )


def flag_fast_samples(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Flag fast samples using each run's speed threshold, and assign them an effort ID."""
    flagged = efforts.flag_fast_samples(
        Logbook.open(spark, data_dir, settings).smoothed_speed, settings.reps
    )
    return with_int_seconds(efforts.number_efforts(flagged, settings.reps)).select(
        "activity_id",
        "elapsed_s",
        "smooth_speed",
        "threshold_speed",
        "has_contrast",
        "is_fast",
        "effort_id",
    )


def fast_efforts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Summarise the fast efforts in runs with speed contrast, including the speed before, during and after each."""
    flagged = efforts.flag_fast_samples(
        Logbook.open(spark, data_dir, settings).smoothed_speed, settings.reps
    )
    return efforts.summarize_efforts(
        efforts.build_effort_context(flagged.filter("has_contrast"), settings.reps)
    )


def effort_edges(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the time and distance at the start and end of each fast effort, interpolated between samples."""
    return Logbook.open(spark, data_dir, settings).efforts.drop(
        "avg_hr", "max_hr", "has_contrast"
    )


def usual_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the athlete's trailing 60-day median speed as of each run, the baseline a rep must exceed."""
    return Logbook.open(spark, data_dir).usual_speed.drop("baseline_speed")


def qualify_reps(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each effort long enough to be a rep, with flags explaining why it did or did not qualify."""
    logbook = Logbook.open(spark, data_dir)
    candidates = efforts.find_efforts(
        logbook.samples, settings.reps, needs_contrast=False
    )
    return reps.qualify_reps(candidates, logbook.usual_speed, settings.reps).select(
        *efforts.EFFORT_KEYS,
        "rep_time_s",
        "gps_distance_m",
        "nominal_distance_m",
        "usual_speed",
        "has_contrast",
        "is_hard",
        "is_workout",
    )


def detect_reps(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect the hard reps in interval sessions using speed only."""
    return Logbook.open(spark, data_dir, settings).reps


def workout_labels(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build a summary label for each interval session, such as '4 x 400 m + 2 x 800 m'."""
    return Logbook.open(spark, data_dir, settings).workout_labels.drop(
        "total_rep_time_s"
    )
