"""Incremental updates to the full feature table from streams of stays, diagnoses and readings."""

from dataclasses import replace

from pyspark.sql import DataFrame

from stayspark.incremental.features import STAY_COLUMNS, FeatureStore
from stayspark.operators.readings import filter_concept_readings, filter_valid_readings
from stayspark.presets import STANDARD_FEATURES, FeatureSet
from stayspark.sources.storage import SharedPath
from stayspark.sources.tables import HospitalTables
from stayspark.sources.versioned import VersionedTable
from stayspark.streaming.batches import StreamJob, for_each_multi_stream_batch

STREAMED_TABLES = ("icustays", "diagnoses_icd", "labevents", "chartevents")


def build_feature_table_job(
    tables: HospitalTables,
    output_dir: SharedPath,
    features: FeatureSet = STANDARD_FEATURES,
) -> StreamJob:
    """Build a job that upserts each completed stay's features on arrival and when they may change.

    The ``STREAMED_TABLES`` of ``tables`` must be streams and the others static. A stay may arrive
    once while it is open and again after it has ended.
    """
    store = FeatureStore(output_dir, features, fixed_admissions=True)
    diagnoses = VersionedTable(output_dir / "diagnoses", found_by="hadm_id")
    labs, vitals = features.labs, features.vitals

    def process_batch(
        batch_id: int, diagnoses_icd: DataFrame, **batch_dfs: DataFrame
    ) -> None:
        new_diagnoses = diagnoses.commit(batch_id, diagnoses_icd)
        store.add(
            batch_id,
            replace(tables, diagnoses_icd=new_diagnoses, **batch_dfs),
            diagnoses,
        )

    streams = {
        "icustays": tables.icustays.select(*STAY_COLUMNS),
        "diagnoses_icd": tables.diagnoses_icd.select("hadm_id", "icd9_code"),
        "labevents": filter_valid_readings(
            filter_concept_readings(tables.labevents, labs), labs
        ),
        "chartevents": filter_valid_readings(
            filter_concept_readings(tables.chartevents, vitals), vitals
        ),
    }
    writer = for_each_multi_stream_batch(streams, process_batch)
    return StreamJob(writer, output_dir, lambda: store.read().drop("merge_action"))
