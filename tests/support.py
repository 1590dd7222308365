"""Naive reference implementations and assertion helpers for tests."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.models.ensemble import TreeEnsemble
from riskloom.schema import PRODUCTION_FEATURES
from riskloom.sources.tables import VersionedTable

NAN = float("nan")
INF = float("inf")


class Tables:
    """A folder of Parquet tables, readable through Arrow, pandas and DuckDB."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._database = duckdb.connect()
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has none.
        self._database.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in folder.glob("*.parquet"):
            self._database.read_parquet(str(path)).create_view(path.stem)

    def sql(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def frame(self, name: str) -> pd.DataFrame:
        return self.arrow(name).to_pandas()

    def labelled(self, name: str) -> pd.DataFrame:
        pdf = self.frame(name).dropna(subset="loss")
        return pdf.assign(label=(pdf.loss > 0).astype(int))

    def usable_scores(self) -> dict[tuple[int, str], pd.DataFrame]:
        scores_pdf = self.labelled("score_log").dropna(subset="score")
        return dict(iter(scores_pdf.groupby(["run_id", "model"])))


class Stop(Exception):
    """Raised to simulate a failure partway through a job."""


def _fail_at_commit(monkeypatch, table_name: str, committed: bool) -> None:
    original_commit = VersionedTable.commit
    pending_errors = [Stop()]

    def commit(table, written, tag=None, full=False):
        should_fail = pending_errors and Path(table.folder).name == table_name
        if committed or not should_fail:
            original_commit(table, written, tag, full)
        if should_fail:
            raise pending_errors.pop()

    monkeypatch.setattr(VersionedTable, "commit", commit)


def fail_before_commit(monkeypatch, table_name: str) -> None:
    """Inject a failure before the table's next commit, leaving uncommitted files behind."""
    _fail_at_commit(monkeypatch, table_name, committed=False)


def fail_after_commit(monkeypatch, table_name: str) -> None:
    """Inject a failure immediately after the table's next commit succeeds."""
    _fail_at_commit(monkeypatch, table_name, committed=True)


def write_files(folder: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write text files at paths relative to `folder` and return the folder path."""
    for relative_path, text in contents_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_text(text, newline="")
    return str(folder)


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.6g}"))
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    return (2, value)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, with identical Python types and floats within tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
        expected = _to_tuples(expected)
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (_to_tuples(actual.toArrow()), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_equal(left, right)
    ]
    assert not mismatches[:3]


def reference_margins(model: TreeEnsemble, loans_pdf: pd.DataFrame) -> list[float]:
    """Compute each loan's margin by evaluating the model one tree at a time."""
    margins = []
    for loan in loans_pdf[list(model.features)].map(_number_or_zero).to_dict("records"):
        margin = 0.0
        for tree in chain.from_iterable(model.iterations):
            split_bits = [
                loan[name] > threshold
                for name, threshold in zip(tree.features, tree.thresholds)
            ]
            margin += tree.leaves[
                sum(bit * 2**level for level, bit in enumerate(split_bits))
            ]
        margins.append(margin)
    return margins


def _number_or_zero(value) -> float:
    number = pd.to_numeric(value, errors="coerce")
    return 0.0 if pd.isna(number) else float(number)


def _pairwise_concordance(scores: Sequence[float], labels: Sequence[int]) -> np.ndarray:
    scores, labels = np.asarray(scores, float), np.asarray(labels, float)
    positive_scores, negative_scores = (
        scores[(labels == label) & ~np.isnan(scores)] for label in (1, 0)
    )
    return (positive_scores[:, None] > negative_scores) + (
        positive_scores[:, None] == negative_scores
    ) / 2


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute the AUC over all positive-negative pairs, or return None if there are no pairs."""
    concordance = _pairwise_concordance(scores, labels)
    return float(concordance.mean()) if concordance.size else None


def delong_error(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute DeLong's standard error of the AUC."""
    concordance = _pairwise_concordance(scores, labels)
    return math.sqrt(
        sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
    )


def best_single_feature_auc(
    pdf: pd.DataFrame, features: Sequence[str] = PRODUCTION_FEATURES
) -> float:
    """Return the highest univariate AUC among the features, ranking in either direction."""
    return max(
        0.5 + abs(pairwise_auc(pdf[name].fillna(0), pdf.label) - 0.5)
        for name in features
    )


def student_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value using the finite series for integer degrees of freedom."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    terms, term = [], math.cos(angle) ** (dof % 2)
    for power in range(dof % 2, dof - 1, 2):
        terms.append(term)
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    series = math.sin(angle) * math.fsum(terms)
    return 1 - (2 / math.pi * (angle + series) if dof % 2 else series)


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that `count` is within five standard deviations of the binomial mean."""
    std_dev = math.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= 5 * std_dev


def physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan printed by `explain`."""
    df.explain("formatted")
    return capsys.readouterr().out
