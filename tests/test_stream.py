"""Streams over landed files: repeats across batches, restarts and alarms. The sales lines are made up for the test."""

import datetime as dt

import pytest
from salesmart.session import scratch_path
from salesmart.streaming.alarms import BranchAlarms, start_alarm_stream

LINE = ("nro_linea bigint, id_cliente bigint, fecha string, producto string, monto string, ganancia string, "
        "rentabilidad_tasa string, sucursal_venta bigint, lote timestamp")


def line(number, day, customer=1, branch=10):
    return (number, customer, "1/2/2024", "cdt", "100", "5", "0.1", branch, dt.datetime(2024, 3, day))


@pytest.fixture
def landing(spark):
    base = scratch_path(spark, "landing")

    def land(name, lines):
        spark.createDataFrame(lines, LINE).coalesce(1).write.parquet(f"{base}/files/{name}.parquet")
        return f"{base}/files"
    land.base = base
    return land


def test_alarms_are_raised_once_while_a_branch_is_silent(spark, landing):
    branches = spark.createDataFrame([(10, "Norte", "Ana"), (20, "Sur", None), (None, "x", "y")], "branch_id bigint, branch string, manager string")
    alarms = BranchAlarms(spark, f"{landing.base}/alarms", branches)

    def run(name, lines):
        start_alarm_stream(spark, landing(name, lines), alarms, f"{landing.base}/checkpoint").awaitTermination()
        return sorted((r.branch_id, r.silent_since.day, r.alarm_at.day, r.branch) for r in alarms.alarms().collect())

    assert run("a", [line(1, 1), line(2, 15)]) == []
    assert run("b", [line(3, 16)]) == [(20, 1, 15, "Sur")]
    assert run("c", [line(3, 16), line(4, 17, branch=20)]) == [(20, 1, 15, "Sur")]
    assert run("d", [line(5, 31, branch=30)]) == [(10, 16, 30, "Norte"), (20, 1, 15, "Sur")]
