"""Laws of the incremental fact load, on small made-up readings: any split of the rows into
batches, loaded in any order, gives the fact a single brute-force pass gives."""

import datetime as dt
import random

import pytest

from stratocast.plans import loads
from stratocast.schemas import RAW_ACTUAL, RAW_ACTUAL_FIELDS
from stratocast.sources.warehouse import Warehouse


def _readings(seed: int, n: int = 40):
    rng = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for wid in range(1, n + 1):
        obs = base + dt.timedelta(minutes=rng.randrange(0, 2 * 24 * 60, 7))
        # Few distinct ingestion stamps, so equal stamps (decided by the raw id) are common.
        ingest = obs + dt.timedelta(hours=rng.choice([0, 1, 1, 30, 90]))
        rows.append({
            "weather_id": wid, "location_id": rng.choice([1, 1, 1, 2, 3]), "weather_type": rng.choice(["Rain", "Clear"]),
            "weather_description": "d", "temp": float(rng.randrange(-20, 100)), "temp_min": 0.0, "temp_max": 1.0,
            "humidity": 50, "pressure": 1000, "wind_speed": 1.0, "observation_datetime": obs,
            "ingestion_datetime": ingest,
        })
    return rows


def _slot(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=t.minute - t.minute % 30, second=0, microsecond=0)


def _brute_force(rows):
    best = {}
    for r in rows:
        key = (r["location_id"], _slot(r["observation_datetime"]))
        rank = (r["ingestion_datetime"], r["weather_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["temp"])
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("seed", [3, 11])
def test_any_batch_split_and_order_gives_the_single_load_fact(spark, tmp_path, seed):
    rows = _readings(seed)
    rng = random.Random(seed)
    shuffled = rows[:]
    rng.shuffle(shuffled)
    cuts = sorted(rng.sample(range(1, len(rows)), 2))
    batches = [shuffled[:cuts[0]], shuffled[cuts[0]:cuts[1]], shuffled[cuts[1]:]]
    names = [n for n, _ in RAW_ACTUAL_FIELDS]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for batch in batches:
        df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in batch], RAW_ACTUAL)
        loads.load_raw_batch(wh, loads.ACTUAL, df, daily=None)
    got = {(r.location_id, r.slot): r.temp for r in loads.natural_fact(wh, loads.ACTUAL).collect()}
    assert got == _brute_force(rows)
    ids = wh.read("dim_datetime").select("datetime_id").collect()
    assert len(ids) == len({r[0] for r in ids})
