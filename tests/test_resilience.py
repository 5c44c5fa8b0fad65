"""Test that results remain correct when tasks fail partway through and are retried."""

from pyspark import TaskContext
from pyspark.sql.types import StructType

from tablemimic import MockSpec
from tablemimic.operators.bins import build_weight_bins
from tablemimic.operators.derive import propagate_first_values
from tablemimic.operators.generate import MockTable
from tests.support import assert_rows_equal, make_profile


def inject_task_failures(df):
    """Return the same rows, failing each even-numbered partition's first task attempt after it yields a batch."""

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch
            if (
                task_context.attemptNumber() == 0
                and task_context.partitionId() % 2 == 0
            ):
                raise RuntimeError("lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_do_not_change_skewed_joins_or_running_totals(spark, any_size):
    df = spark.range(0, 400, 1, 4).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS k", "id AS v", "1D + id % 5 AS weight"
    )

    def apply_operators(source_df):
        return propagate_first_values(
            source_df, ["k"], ["v"], {"first": "v"}
        ), build_weight_bins(source_df, ["k"], ["v"])

    for retried_df, expected_df in zip(
        apply_operators(inject_task_failures(df)), apply_operators(df)
    ):
        assert_rows_equal(inject_task_failures(retried_df), expected_df)


def test_mock_rows_are_written_exactly_once_despite_task_retries(spark, new_area):
    profile = make_profile(
        spark, [{"value_string": value, "weight": 5} for value in "abc"]
    )
    spec = MockSpec(
        StructType.fromDDL("f string, key string"),
        record_ids={"key": r"\w{20}"},
        one_record_each=True,
    )
    mock_df = MockTable(profile, "t", spec).records_of(spark.range(0, 2_000, 1, 4))
    new_area().replace("mock", inject_task_failures(mock_df))
    assert_rows_equal(new_area().read("mock"), mock_df)
