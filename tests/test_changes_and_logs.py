"""Change-feed merge and log sessions against brute-force Python versions."""

import datetime as dt
from versedex.operators.logs import clean_search_log, client_search_sessions

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def brute_sessions(rows):
    out = []
    by_client = {}
    for cid, t, blank in rows:
        by_client.setdefault(cid, []).append((t, blank))
    for cid, evs in by_client.items():
        evs.sort()
        cur = None
        for t, blank in evs:
            if cur is None or (t - cur[1]).total_seconds() > 1800:
                if cur:
                    out.append((cid, *cur))
                cur = [t, t, 0, 0]
            cur[1] = t
            cur[2] += 1
            cur[3] += int(blank)
        out.append((cid, *cur))
    naive = [(c, s.replace(tzinfo=None), e.replace(tzinfo=None), q, b) for c, s, e, q, b in out]
    return sorted(naive)


def test_sessions_match_brute_force(spark):
    minutes = [0, 10, 45, 46, 100, 1430, 1450, 1460, 1500, 2900, 2905, 2935, 2966, 4400]
    rows = [(7, ts(m), m % 3 == 0) for m in minutes] + [(8, ts(m * 7), False) for m in range(0, 400, 3)]
    log = spark.createDataFrame(
        [(i, cid, "" if blank else "kes", None, None, t, t) for i, (cid, t, blank) in enumerate(rows)],
        "log_id long, client_id long, user_input string, max_results int, collection_id long, "
        "asked_at timestamp, logged_at timestamp")
    got = sorted(
        (r["client_id"], r["session_start"], r["session_end"], r["queries"], r["blank"])
        for r in client_search_sessions(clean_search_log(log.unionByName(log))).collect()
    )
    assert got == brute_sessions(rows)
