"""Step-by-step Python models of the ordered detectors, for brute-force checks.

They walk each key's events one at a time, exactly as the rules are stated,
with no attempt at efficiency.
"""

from __future__ import annotations

from collections import defaultdict


def spans_model(events, span, min_hits):
    """events: (key, t, seq, kind) with kind 'hit', 'stop' or 'other'.

    Returns (key, start, last, hits) of kept spans.
    """
    by_key = defaultdict(list)
    for key, t, seq, kind in events:
        by_key[key].append((t, seq, kind))
    out = []
    for key, evs in by_key.items():
        evs.sort()
        run_spans = []  # spans of the current run: [start, end, last, hits]
        def close(stop_t):
            for s in run_spans:
                if s[3] >= min_hits and (stop_t is None or stop_t > s[1]):
                    out.append((key, s[0], s[2], s[3]))
        for t, _, kind in evs:
            if kind == "stop":
                close(t)
                run_spans = []
            elif kind == "hit":
                if run_spans and t <= run_spans[-1][1]:
                    run_spans[-1][2] = t
                    run_spans[-1][3] += 1
                else:
                    run_spans.append([t, t + span, t, 1])
        close(None)
    return out


def login_bursts(rows, span=2, min_hits=2):
    """rows: (user_id, event_type, epoch_s, seq)."""
    events = [
        (u, t, seq, "hit" if et == "fail" else "stop")
        for u, et, t, seq in rows
        if u is not None and t is not None
    ]
    return [(k, s, last, n) for k, s, last, n in spans_model(events, span, min_hits)]


def temperature_alerts(rows, hold=1):
    """rows: (sensor_id trimmed, epoch_s, temperature, seq)."""
    by_sensor = defaultdict(list)
    for sid, t, temp, seq in rows:
        if sid is None or t is None or temp is None:
            continue
        by_sensor[sid].append((t, seq, temp))
    events = []
    for sid, rs in by_sensor.items():
        rs.sort()
        prev = None
        for t, seq, temp in rs:
            kind = "other"
            if prev is not None and temp > prev:
                kind = "hit"
            elif prev is not None and temp < prev:
                kind = "stop"
            events.append((sid, t, seq, kind))
            prev = temp
    return [(k, s, s + hold) for k, s, _, _ in spans_model(events, hold, 1)]


def burst_sources(rows, span=2, min_hits=2):
    """rows: (user_id, ip, event_type, epoch_s, seq) -> {(day, ip): (bursts, accounts, failures)}."""
    import datetime as dt

    by_user = defaultdict(list)
    for u, ip, et, t, seq in rows:
        if u is not None and t is not None:
            by_user[u].append((t, seq, et == "fail", ip))
    members = []  # (user, burst start, ip)
    for u, evs in by_user.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        spans = []  # [start, end, hits, ips]
        def close(stop_t):
            for s in spans:
                if s[2] >= min_hits and (stop_t is None or stop_t > s[1]):
                    members.extend((u, s[0], ip) for ip in s[3])
        for t, _, fail, ip in evs:
            if not fail:
                close(t)
                spans = []
            elif spans and t <= spans[-1][1]:
                spans[-1][2] += 1
                spans[-1][3].append(ip)
            else:
                spans.append([t, t + span, 1, [ip]])
        close(None)
    out = defaultdict(lambda: [set(), set(), 0])
    for u, start, ip in members:
        day = dt.datetime.fromtimestamp(start, dt.timezone.utc).date().isoformat()
        cell = out[(day, ip)]
        cell[0].add((u, start))
        cell[1].add(u)
        cell[2] += 1
    return {k: (len(v[0]), len(v[1]), v[2]) for k, v in out.items()}


def climb_episodes(rows, hold=1):
    """rows: (sensor_id trimmed, epoch_s, temperature, seq) -> one tuple per run between falls."""
    by_sensor = defaultdict(list)
    for sid, t, temp, seq in rows:
        if sid is not None and t is not None and temp is not None:
            by_sensor[sid].append((t, seq, temp))
    out = []
    for sid, rs in by_sensor.items():
        rs.sort(key=lambda r: (r[0], r[1]))
        runs, prev = [[]], None
        for t, seq, temp in rs:
            kind = "none"
            if prev is not None:
                kind = "hit" if temp > prev else "stop" if temp < prev else "none"
            runs[-1].append((t, temp, kind))
            prev = temp
            if kind == "stop":
                runs.append([])
        if not runs[-1]:
            runs.pop()
        for run in runs:
            spans = []
            for t, _, kind in run:
                if kind == "hit" and not (spans and t <= spans[-1][1]):
                    spans.append([t, t + hold])
            stop_t = run[-1][0] if run[-1][2] == "stop" else None
            alerts = sum(1 for s in spans if stop_t is None or stop_t > s[1])
            out.append((
                sid, run[0][0], run[-1][0], len(run), sum(k == "hit" for *_, k in run),
                run[0][1], max(x[1] for x in run), run[-1][2] == "stop", alerts,
            ))
    return out
