"""Continuous scoring with automatic retraining on incoming outcomes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import literal, quote_identifiers
from tabclass.operators import outcomes as pairing
from tabclass.operators.selection import filter_complete_rows
from tabclass.schema import Roles
from tabclass.storage.loaded_table import IncrementalTable
from tabclass.storage.scratch import scratch_folder
from tabclass.storage.versions import Versions
from tabclass.streaming.feed import (
    StreamHandle,
    deduplicate_stream,
    start_foreach_batch,
    write_batch,
)
from tabclass.trees.classifier import Classifier
from tabclass.trees.growth import DEFAULT_LIMITS, Limits

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = (
    "request_id",
    "prospect_id",
    "model_version",
    "status",
    "predicted",
    "yes_share",
)


class LiveModel:
    """Two independent streams that share a model folder: ``score`` reads it and ``learn`` writes it.

    The initial model is fitted on the labelled ``history``. Once the number of prospects with a new or
    corrected outcome reaches ``refit_fraction`` of the training set size, the model is refitted on the
    history plus all labelled requests. Scoring continues meanwhile, and switches at its next batch.

    All state is stored under ``output``, so either stream can be stopped and restarted at any time.
    """

    def __init__(
        self,
        history: DataFrame,
        roles: Roles,
        output: str,
        refit_fraction: float = 0.01,
        limits: Limits = DEFAULT_LIMITS,
    ):
        self._spark = history.sparkSession
        self._history = filter_complete_rows(history, roles).selectExpr(
            quote_identifiers(roles.labelled)
        )
        self._roles = roles
        self._output = output
        self._refit_share = refit_fraction
        self._limits = limits
        self._scored = IncrementalTable(self._spark, f"{output}/predictions")
        self._outcomes = IncrementalTable(
            self._spark,
            f"{output}/outcomes",
            pairing.PROSPECT_KEY,
            pairing.OUTCOME_VERSION_COLUMNS,
        )
        self._loaded: dict[int, Classifier] = {}
        self.models = Versions(self._spark, f"{output}/model")
        if self.models.latest() is None:
            self._fit_and_publish(self._history, batch=-1)

    def score(self, requests: DataFrame, every: str | None = None) -> StreamHandle:
        """Score each request once with the current model, recording its version in ``model_version``."""
        deduped_df = deduplicate_stream(requests.drop(self._roles.label), "request_id")
        query = start_foreach_batch(
            deduped_df, self._score_batch, f"{self._output}/scoring", every
        )
        return StreamHandle(
            query, lambda: self._scored.read().select(*_PREDICTION_COLUMNS)
        )

    def learn(self, outcomes: DataFrame, every: str | None = None) -> StreamHandle:
        """Upsert each prospect's latest outcome, and publish a new model whenever a refit is due."""
        deduped_df = deduplicate_stream(outcomes, "outcome_id")
        query = start_foreach_batch(
            deduped_df, self._learn_batch, f"{self._output}/learning", every
        )
        return StreamHandle(query, self._outcomes.read)

    def _score_batch(self, requests: DataFrame, batch: int) -> None:
        version = self.models.current()
        if version.number not in self._loaded:
            self._loaded = {version.number: Classifier.read_from(version)}
        scored_df = self._loaded[version.number].score(requests, unseen="ignore")
        write_batch(
            self._scored,
            batch,
            scored_df.selectExpr("*", f"{literal(version.number)} AS model_version"),
        )

    def _learn_batch(self, outcomes: DataFrame, batch: int) -> None:
        latest_df = pairing.get_latest_outcomes(outcomes, self._roles.label)
        write_batch(
            self._outcomes,
            batch,
            latest_df.selectExpr("*", f"{literal(batch)} AS batch"),
        )
        if self._scored.last_load() is None or not self._is_refit_due():
            return
        # Recompute the join on every refit, since a request may arrive after its outcome.
        labelled_df = pairing.label_requests(
            self._scored.read(), self._outcomes.read(), self._roles
        )
        complete_df = filter_complete_rows(labelled_df, self._roles).selectExpr(
            quote_identifiers(self._roles.labelled)
        )
        with scratch_folder(self._spark) as scratch:
            self._fit_and_publish(
                self._history.unionByName(scratch.write(complete_df)), batch
            )

    def _is_refit_due(self) -> bool:
        last_fit = self.models.current().notes
        n_new = self._outcomes.read().filter(f"batch > {last_fit['batch']}").count()
        return n_new > 0 and n_new >= self._refit_share * last_fit["n_train"]

    def _fit_and_publish(self, train_df: DataFrame, batch: int) -> None:
        model = Classifier.fit(train_df, self._roles, self._limits)
        n_train = model.tree.nodes.selectExpr("max(n)").first()[0]
        version = model.save(self.models.folder.path, batch=batch, n_train=n_train)
        log.info("published model %d, fitted on %d rows", version.number, n_train)
