"""Traffic jams and speed forecasts against plain versions, on small made-up speeds."""

import random

import pytest
from roadspeed.operators.forecast import forecast_errors, forecast_speeds

SPEEDS = "edge_id long, slot long, avg_speed double, n_points long"


def test_forecasts_learn_from_earlier_days_alone(spark):
    rng = random.Random(4)
    rows = [(e, 288 * day + t, 20.0 + 5 * e + rng.random(), rng.randint(1, 5))
            for e in range(6) for day in (100, 101, 103) for t in range(0, 288, 9) if e < 5 or day == 103]
    mean = lambda some: sum(r[2] * r[3] for r in some) / sum(r[3] for r in some)

    def plainly(row, weight=300.0):
        before = [r for r in rows if r[1] // 288 < row[1] // 288]
        of_edge = [r for r in before if r[0] == row[0]]
        of_hour = [r for r in of_edge if r[1] % 288 // 12 == row[1] % 288 // 12]
        value = mean(before)
        for some in (of_edge, of_hour):
            value = (weight * value + sum(r[2] * r[3] for r in some)) / (weight + sum(r[3] for r in some))
        return value

    forecasts = forecast_speeds(spark.createDataFrame(rows, SPEEDS))
    got = {(r.edge_id, r.slot): r.forecast_speed for r in forecasts.collect()}
    assert got == {r[:2]: pytest.approx(plainly(r)) for r in rows if r[1] // 288 > 100}
    total = {r.day: r for r in forecast_errors(forecasts).collect()}[None]
    assert total.forecast_rmse < total.plain_rmse
    changed = [(e, s, v + 100 * (s // 288 == 103), n) for e, s, v, n in rows]
    again = {(r.edge_id, r.slot): r.forecast_speed for r in forecast_speeds(spark.createDataFrame(changed, SPEEDS)).collect()}
    assert again == {k: pytest.approx(v) for k, v in got.items()}
