"""A plain-Python model of page ingest, used to check the Spark jobs row for row."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

UTC = dt.timezone.utc


def pages(sf_dir: str) -> list[dict]:
    df = pd.read_parquet(f"{sf_dir}/landed_page.parquet")
    out = []
    for r in df.to_dict("records"):
        r["fetched_at"] = r["fetched_at"].tz_convert("UTC").tz_localize(None).to_pydatetime()
        try:
            r["json"] = json.loads(r["body"])
        except ValueError:
            r["json"] = None
        if r["key"] is not None and not isinstance(r["key"], str):
            r["key"] = None
        out.append(r)
    return out


def local(text):
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def utc(text):
    try:
        t = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def latest(ps, listing):
    best = {}
    for p in ps:
        k = tuple(p[c] for c in listing) + (p["page"],)
        if k not in best or p["landing_id"] > best[k]["landing_id"]:
            best[k] = p
    groups = {}
    for k, p in best.items():
        groups.setdefault(k[:-1], []).append(p)
    return {k: sorted(v, key=lambda p: p["page"]) for k, v in groups.items()}


def news_stop(p):
    b = p["json"]
    status = b.get("status") if isinstance(b, dict) else None
    if status == "ok":
        arts = b.get("articles") or []
        return (not any(a.get("title") is not None for a in arts)), False
    empty = status == "error" and b.get("code") == "maximumResultsReached"
    return True, not empty


def cut_news(ps):
    out = []
    for (pull, key), group in latest([p for p in ps if p["kind"] == "news"], ["pull_id", "key"]).items():
        failed = False
        for p in group:
            stop, fail = news_stop(p)
            if stop:
                failed = fail
                break
        for i, p in enumerate(group, start=1):
            if p["page"] != i or news_stop(p)[0]:
                break
            out.append((pull, key, p["page"], p["landing_id"], p["integration"], failed))
    return out


def token_error(p):
    b = p["json"]
    if not isinstance(b, dict):
        return True, None
    if b.get("error") is not None:
        errs = b["error"].get("errors") or []
        return True, (errs[0].get("reason") if errs else None)
    return False, None


def cut_tokens(ps):
    kept, outcome = [], {}
    listed = [p for p in ps if p["kind"] in ("subscriptions", "search")]
    for (pull, kind, key), group in latest(listed, ["pull_id", "kind", "key"]).items():
        trunc = fail = False
        rows = []
        for i, p in enumerate(group, start=1):
            if p["page"] != i:
                break
            err, reason = token_error(p)
            if err:
                if reason == "quotaExceeded":
                    trunc = True
                else:
                    fail = True
                break
            rows.append(p)
            if p["json"].get("nextPageToken") is None:
                break
        outcome[(pull, kind, key)] = (trunc, fail)
        kept += [(pull, kind, key, p["page"], p["landing_id"], trunc, fail) for p in rows]
    return kept, outcome


def top_channels(ps, k=5):
    kept, _ = cut_tokens(ps)
    kept_ids = {r[4] for r in kept}
    by_pull = {}
    for p in ps:
        if p["kind"] == "subscriptions" and p["landing_id"] in kept_ids:
            for pos, it in enumerate(p["json"].get("items") or []):
                cnt = (it.get("contentDetails") or {}).get("totalItemCount") or 0
                by_pull.setdefault(p["pull_id"], []).append((-cnt, p["page"], pos, it["snippet"]["resourceId"]["channelId"], cnt, p["integration"]))
    out = []
    for pull, chans in by_pull.items():
        for rank, c in enumerate(sorted(chans)[:k], start=1):
            out.append((pull, rank, c[5], c[3], c[4]))
    return out


def cursors(sf_dir):
    st = pd.read_parquet(f"{sf_dir}/puller_state.parquet")
    return {int(r.integration): local(json.loads(r.value)["last_processed_at"]) for r in st.itertuples()}


def starts(ps):
    s = {}
    for p in ps:
        s[p["pull_id"]] = min(s.get(p["pull_id"], p["fetched_at"]), p["fetched_at"])
    return s


def channel_videos(ps, sf_dir, bounds=None):
    top = {(r[0], r[3]) for r in top_channels(ps)}
    kept, _ = cut_tokens(ps)
    kept_ids = {r[4] for r in kept}
    cur = cursors(sf_dir)
    st = starts(ps)
    integ = {p["pull_id"]: p["integration"] for p in ps}
    out = []
    for p in ps:
        if p["kind"] != "search" or p["landing_id"] not in kept_ids:
            continue
        if (p["pull_id"], p["key"]) not in top:
            continue
        bound = (bounds or {}).get(p["pull_id"]) or cur.get(integ[p["pull_id"]]) or dt.datetime.combine(st[p["pull_id"]].date() - dt.timedelta(days=1), dt.time())
        for it in p["json"].get("items") or []:
            sn = it["snippet"]
            pub = utc(sn.get("publishedAt"))
            if pub is not None and pub >= bound:
                out.append((p["pull_id"], p["integration"], p["key"], it["id"]["videoId"], sn.get("title"), sn.get("description"), pub))
    return out


def ingest_news(ps):
    kept = {r[3] for r in cut_news([p for p in ps if p["key"] is not None])}
    st = starts(ps)
    out = []
    for p in ps:
        if p["landing_id"] in kept:
            for a in p["json"].get("articles") or []:
                pub = local(a.get("publishedAt"))
                if a.get("title") is not None and pub is not None:
                    out.append((st[p["pull_id"]].date(), p["integration"], p["key"], a["title"], a.get("description"), a.get("url"), pub, "Text"))
    return out


def ingest_videos(ps, sf_dir):
    st = starts(ps)
    return [
        (st[v[0]].date(), v[1], None, v[4], v[5], "https://www.youtube.com/watch?v=" + v[3], v[6], "Video")
        for v in channel_videos(ps, sf_dir)
    ]


def pull_totals(ps, sf_dir):
    st = starts(ps)
    news_pulls = {p["pull_id"] for p in ps if p["kind"] == "news"}
    integ = {}
    for p in ps:
        integ[p["pull_id"]] = max(integ.get(p["pull_id"], p["integration"]), p["integration"])
    counts = {}
    pulled = {}
    kept = {r[3]: r[0] for r in cut_news([p for p in ps if p["key"] is not None])}
    for p in ps:
        if p["landing_id"] in kept:
            n = sum(1 for a in p["json"].get("articles") or [] if a.get("title") is not None and local(a.get("publishedAt")) is not None)
            counts[p["pull_id"]] = counts.get(p["pull_id"], 0) + n
    for v in channel_videos(ps, sf_dir):
        pulled[v[0]] = pulled.get(v[0], 0) + 1
    failed = {}
    for r in cut_news_all(ps):
        failed[r[0]] = failed.get(r[0], False) or r[1]
    _, outcome = cut_tokens(ps)
    for (pull, _, _), (_, f) in outcome.items():
        failed[pull] = failed.get(pull, False) or f
    out = []
    for pull in st:
        is_news = pull in news_pulls
        out.append((pull, integ[pull], "news" if is_news else "video", (counts if is_news else pulled).get(pull, 0), failed.get(pull, False)))
    return out


def cut_news_all(ps):
    """(pull, failed) for every news listing, including those with no kept page."""
    out = []
    for (pull, key), group in latest([p for p in ps if p["kind"] == "news"], ["pull_id", "key"]).items():
        failed = False
        for p in group:
            stop, fail = news_stop(p)
            if stop:
                failed = fail
                break
        out.append((pull, failed))
    return out
