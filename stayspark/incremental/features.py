"""An incrementally updated feature table that recomputes only the stays affected by new data."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from stayspark import clinical
from stayspark.incremental.coverage import (
    REFERENCE_TABLES,
    EMPTY_COVERAGE,
    EVENT_TABLES,
    Coverage,
    measure,
    get_incremental_batch,
)
from stayspark.incremental.summaries import LateArrivingOwnerSummary, IncrementalSummary
from stayspark.operators.joins import salted_lookup_join, prefilter_by_keys
from stayspark.operators.readings import filter_concept_readings
from stayspark.presets import STANDARD_FEATURES, FeatureSet
from stayspark.session import run_in_parallel
from stayspark.sources.storage import SharedPath, held
from stayspark.sources.tables import HospitalTables
from stayspark.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

STAY_COLUMNS = ("icustay_id", "subject_id", "hadm_id", "intime", "outtime")


class FeatureStore:
    """Stores the feature table and the running aggregates used to compute its means.

    ``merge_action`` records the last operation on a row: ``inserted``, ``updated``, or
    ``unchanged`` if it has not been modified since the initial load. Write to a store with either
    ``update`` or ``add``, not both, and always with the same ``features``. With
    ``fixed_admissions``, lab results for an unknown admission are dropped instead of buffered
    until the admission arrives.
    """

    def __init__(
        self,
        path: SharedPath,
        features: FeatureSet = STANDARD_FEATURES,
        fixed_admissions: bool = False,
    ):
        self._path, self._set = path, features
        lab_summary_cls = (
            IncrementalSummary if fixed_admissions else LateArrivingOwnerSummary
        )
        self._labs = lab_summary_cls(path / "labs", features.labs)
        self._vitals = LateArrivingOwnerSummary(path / "vitals", features.vitals)
        self._links = VersionedTable(path / "links", found_by="hadm_id")
        self._features = VersionedTable(path / "features", key=["icustay_id"])

    def is_empty(self) -> bool:
        return self._features.last_version() < 0

    def read(self) -> DataFrame:
        return self._features.read()

    def update(self, tables: HospitalTables) -> None:
        """Apply any changes since the last update, given a full snapshot of the source ``tables``.

        Each update saves its coverage. New readings are detected by ``storetime`` and new stays by
        ID. If the reference tables have changed, every stay's features are recomputed from the
        stored aggregates. Backdated readings cannot be distinguished from those already processed,
        so they trigger a full rebuild of the aggregates. Either way, only changed rows are written.

        Raises ``ValueError`` if a stored stay is no longer a completed stay in ``tables``.
        """
        self._check_definition()
        batch_id = max(self._vitals.last_batch(), self._labs.last_batch()) + 1
        coverage_path, previous_path = (
            self._path / f"coverage/{n:012d}.json" for n in (batch_id, batch_id - 1)
        )
        # The coverage file is written last, so if it is missing the previous update was interrupted.
        previous = (
            Coverage.from_json(previous_path.read_bytes())
            if previous_path.exists()
            else EMPTY_COVERAGE
        )

        def run_full_refresh() -> None:
            logger.info("Adding up all readings for %s", self._path)
            self._take_in(batch_id, tables, describe_all=True, anew=True)

        def validate_and_bootstrap() -> None:
            self._check_none_lost(tables.icustays)
            if previous is EMPTY_COVERAGE:
                run_full_refresh()

        tasks = [lambda: measure(tables, previous.horizon), validate_and_bootstrap]
        (current, pre_cutoff), _ = run_in_parallel(self._path.spark, tasks)
        if previous is not EMPTY_COVERAGE:
            if current == previous:
                return
            if pre_cutoff.differs(previous, EVENT_TABLES):
                run_full_refresh()
            else:
                batch = replace(
                    get_incremental_batch(tables, previous.horizon),
                    icustays=tables.icustays,
                )
                self._take_in(
                    batch_id,
                    batch,
                    describe_all=current.differs(previous, REFERENCE_TABLES),
                )
        coverage_path.publish(current.to_json().encode())

    def add(
        self,
        batch_id: int,
        batch: HospitalTables,
        diagnoses: VersionedTable | None = None,
    ) -> None:
        """Apply the batch with the given zero-based ``batch_id``.

        ``batch`` must contain only readings that were in no earlier batch, at least the new or
        newly completed stays, and full snapshots of the other tables. If its diagnoses are also
        incremental, pass the full table as ``diagnoses``. The write is atomic and idempotent: an
        interruption leaves the feature table unchanged, and replaying a batch is a no-op.
        """
        self._check_definition()
        next_batch_id = self._features.last_version() + 1
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {batch_id} cannot be added before batch {next_batch_id}"
            )
        if batch_id == next_batch_id:
            self._take_in(batch_id, batch, diagnoses)

    def _check_definition(self) -> None:
        definition_path = self._path / "definition.txt"
        definition = repr(self._set).encode()
        if not definition_path.exists():
            definition_path.publish(definition)
        elif definition_path.read_bytes() != definition:
            raise ValueError(
                f"{self._path} holds other features; they are described in {definition_path}"
            )

    def _check_none_lost(self, icustays: DataFrame) -> None:
        if not self.is_empty():
            completed_stays = icustays.filter(isnotnull("outtime"))
            if (
                missing_count := self.read()
                .select("icustay_id")
                .join(completed_stays, "icustay_id", "anti")
                .count()
            ):
                raise ValueError(
                    f"{missing_count} stays in {self._path} are no longer completed stays"
                )

    def _take_in(
        self,
        batch_id: int,
        batch: HospitalTables,
        diagnoses: VersionedTable | None = None,
        describe_all: bool = False,
        anew: bool = False,
    ) -> None:
        completed_stays = batch.icustays.select(*STAY_COLUMNS).filter(
            isnotnull("outtime")
        )
        vital_readings = filter_concept_readings(batch.chartevents, self._set.vitals)
        lab_readings = filter_concept_readings(batch.labevents, self._set.labs)
        admissions = batch.admissions.select("hadm_id", self._set.labs.anchor)

        def update_stay_tables() -> tuple[DataFrame, DataFrame]:
            stays = self._vitals.admit(batch_id, completed_stays, anew)
            tasks = [
                lambda: self._vitals.add(
                    batch_id, vital_readings, completed_stays, anew
                ),
                lambda: self._links.commit(
                    batch_id, stays["hadm_id", "icustay_id"], anew=anew
                ),
            ]
            return stays, run_in_parallel(self._path.spark, tasks)[0]

        (new_stays, updated_vitals), updated_labs = run_in_parallel(
            self._path.spark,
            [
                update_stay_tables,
                lambda: self._labs.add(batch_id, lab_readings, admissions, anew),
            ],
        )
        if self.is_empty():
            feature_rows = self._describe(new_stays, batch, diagnoses, few=False)
            self._features.commit(
                batch_id, feature_rows.withColumn("merge_action", lit("unchanged"))
            )
        elif describe_all:
            feature_rows = self._describe(
                self._vitals.owners.read(), batch, diagnoses, few=False
            )
            existing = self.read().drop("merge_action")
            self._features.commit(
                batch_id, _add_merge_action(feature_rows.subtract(existing), existing)
            )
        else:
            changed_hadm_ids = updated_labs.select("hadm_id")
            if diagnoses is not None:
                changed_hadm_ids = changed_hadm_ids.union(
                    batch.diagnoses_icd.select("hadm_id")
                ).distinct()
            linked_stays = salted_lookup_join(
                self._links.read(changed_hadm_ids),
                "hadm_id",
                changed_hadm_ids,
                how="semi",
            )
            new_ids, vitals_ids, linked_stays = (
                df.select("icustay_id")
                for df in (new_stays, updated_vitals, linked_stays)
            )
            with held(
                new_ids.union(vitals_ids).union(linked_stays).distinct()
            ) as affected_ids:
                self._renew(batch_id, affected_ids, batch, diagnoses)

    def _renew(
        self,
        batch_id: int,
        stay_ids: DataFrame,
        batch: HospitalTables,
        diagnoses: VersionedTable | None,
    ) -> None:
        stays_table = self._vitals.owners
        with held(
            stays_table.read(stay_ids).join(stay_ids, "icustay_id", "semi")
        ) as stays:
            feature_rows = self._describe(stays, batch, diagnoses, few=True)
            self._features.commit(
                batch_id,
                _add_merge_action(
                    feature_rows, stays_table.read_before(batch_id, stay_ids)
                ),
            )

    def _describe(
        self,
        stays: DataFrame,
        tables: HospitalTables,
        diagnoses: VersionedTable | None,
        few: bool,
    ) -> DataFrame:
        """Compute the feature rows for ``stays``. If ``few`` is set, prefilter all sources by key."""
        filter_keys = stays if few else None

        def maybe_prefilter(df: DataFrame, key: str) -> DataFrame:
            return prefilter_by_keys(df, key, stays) if few else df

        diagnosis_rows = (
            diagnoses.read(filter_keys)
            if diagnoses
            else maybe_prefilter(tables.diagnoses_icd, "hadm_id")
        )
        demographic_tables = maybe_prefilter(
            tables.patients, "subject_id"
        ), maybe_prefilter(tables.admissions, "hadm_id")
        return clinical.join_features(
            clinical.get_completed_stays(stays),
            clinical.build_demographics(*demographic_tables),
            clinical.summarize_diagnoses(
                diagnosis_rows, tables.d_icd_diagnoses, self._set.conditions
            ),
            self._labs.read(filter_keys),
            self._vitals.read(filter_keys),
            self._set,
        ).select(*self._set.table_columns)


def _add_merge_action(df: DataFrame, existing: DataFrame) -> DataFrame:
    existing_keys = existing.select("icustay_id", lit("updated").alias("merge_action"))
    return df.join(existing_keys, "icustay_id", "left").fillna(
        {"merge_action": "inserted"}
    )
