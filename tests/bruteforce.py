"""Plain-Python re-statement of the Raw and item rules, used as a test oracle
for the queries that parse JSON. It reads the Parquet tables with pyarrow and
evaluates every rule row by row with the standard library; it shares no code
with the Spark implementation."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

FIELDS = [
    ("basDt", "base_date"), ("srtnCd", "short_code"), ("isinCd", "isin_code"), ("itmsNm", "item_name"),
    ("mrktCtg", "market_category"), ("clpr", "close_price"), ("vs", "price_change"), ("fltRt", "change_rate"),
    ("mkp", "open_price"), ("hipr", "high_price"), ("lopr", "low_price"), ("trqu", "trading_volume"),
    ("trPrc", "trading_value"), ("lstgStCnt", "listed_share_count"), ("mrktTotAmt", "market_cap"),
]
TEXT = {"short_code", "isin_code", "item_name", "market_category"}
REQUIRED = ["source_response_id", "base_date", "short_code", "isin_code", "item_name", "market_category",
            "close_price", "open_price", "high_price", "low_price", "trading_volume", "trading_value",
            "listed_share_count", "market_cap"]
MEASURES = ["close_price", "open_price", "high_price", "low_price", "trading_volume", "trading_value",
            "listed_share_count", "market_cap"]
PAGE_RULES = ["missing_field", "page_no", "total_count", "returned_count", "structure", "result_code",
              "item_shape", "item_count", "page_no_mismatch", "total_mismatch"]
BATCH_RULES = ["empty_batch", "total_differs", "page_sequence", "item_sum"]
BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1


def read(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def blank(v) -> bool:
    return v is None or (isinstance(v, str) and v.strip() == "")


def parse_date(v):
    if blank(v):
        return None
    t = v.strip()
    if not re.fullmatch(r"[0-9]{8}", t, re.ASCII):
        return None
    try:
        return dt.datetime.strptime(t, "%Y%m%d").date()
    except ValueError:
        return None


def parse_bigint(v):
    if blank(v):
        return None
    t = v.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t, re.ASCII):
        return None
    n = int(t)
    return n if BIGINT_MIN <= n <= BIGINT_MAX else None


def parse_rate(v):
    if blank(v):
        return None
    t = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t, re.ASCII):
        return None
    d = decimal.Decimal(t)
    if d != d.quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_DOWN):
        return None
    if abs(d) >= decimal.Decimal(10) ** 12:
        return None
    return d


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def load(payload):
    if payload is None:
        return None, False
    try:
        return json.loads(payload), True
    except ValueError:
        return None, False


def items_of(obj):
    resp = obj.get("response") if isinstance(obj, dict) else None
    body = resp.get("body") if isinstance(resp, dict) else None
    items = body.get("items") if isinstance(body, dict) else None
    item = items.get("item") if isinstance(items, dict) else None
    if isinstance(item, list):
        return item
    if isinstance(item, dict) and item:
        return [item]
    return []


def success_pages(pages):
    seen, out = set(), []
    for p in pages:
        if p["result_code"] == "00" and p["response_id"] not in seen:
            seen.add(p["response_id"])
            out.append(p)
    return out


def explode_items(pages):
    out = []
    for p in success_pages(pages):
        obj, ok = load(p["payload"])
        if not ok:
            continue
        for pos, el in enumerate(items_of(obj)):
            row = {"source_response_id": p["response_id"], "run_id": p["run_id"],
                   "requested_base_date": p["requested_base_date"], "page_no": p["page_no"], "item_pos": pos}
            for f, _ in FIELDS:
                row[f] = json_text(el.get(f)) if isinstance(el, dict) else None
            out.append(row)
    return out


def typed(items):
    out = []
    for it in items:
        r = {k: it[k] for k in ("source_response_id", "item_pos", "run_id", "requested_base_date", "page_no")}
        for f, c in FIELDS:
            v = it[f]
            if c == "base_date":
                r[c] = parse_date(v)
            elif c == "change_rate":
                r[c] = parse_rate(v)
            elif c in TEXT:
                r[c] = v
            else:
                r[c] = parse_bigint(v)
        out.append(r)
    return out


def cast_failures(items):
    out = []
    for it in items:
        for f, c in FIELDS:
            if c in TEXT:
                continue
            v = it[f]
            parser = parse_date if c == "base_date" else parse_rate if c == "change_rate" else parse_bigint
            if not blank(v) and parser(v) is None:
                out.append((it["source_response_id"], it["item_pos"], it["run_id"], it["requested_base_date"], c, v, "DQ"))
    return out


def required_fields(rows):
    out = []
    for r in rows:
        for c in REQUIRED:
            if (blank(r[c]) if c in TEXT else r[c] is None):
                out.append((r["run_id"], r["requested_base_date"], r["source_response_id"], r["item_pos"], c, "DQ"))
    return out


def duplicate_keys(rows):
    counts = {}
    for r in rows:
        if r["base_date"] is None or blank(r["isin_code"]):
            continue
        k = (r["run_id"], r["requested_base_date"], r["base_date"], r["isin_code"])
        counts[k] = counts.get(k, 0) + 1
    return [k + (n, "PG") for k, n in counts.items() if n > 1]


def value_ranges(rows):
    out = []
    for r in rows:
        ident = (r["run_id"], r["requested_base_date"], r["source_response_id"], r["item_pos"])
        for c in MEASURES:
            if r[c] is not None and r[c] < 0:
                out.append(ident + (f"negative_{c}", "DQ"))
        if r["high_price"] is not None and r["low_price"] is not None and r["high_price"] < r["low_price"]:
            out.append(ident + ("high_below_low", "DQ"))
    return out


def code_formats(rows):
    out = []
    for r in rows:
        ident = (r["run_id"], r["requested_base_date"], r["source_response_id"], r["item_pos"])
        s, i = r["short_code"], r["isin_code"]
        if not blank(s) and not re.fullmatch(r"[A-Z0-9]{6}", s):
            out.append(ident + ("short_code_format", s, "DQ"))
        if not blank(i) and not re.fullmatch(r"[A-Z]{2}[A-Z0-9]{9}[0-9]", i):
            out.append(ident + ("isin_format", i, "DQ"))
    return out


def runs_of(pages):
    return sorted({(p["run_id"], p["requested_base_date"]) for p in pages}, key=str)


def first_totals(pages):
    best = {}
    for p in success_pages(pages):
        k = (p["run_id"], p["requested_base_date"])
        o = (p["page_no"], p["response_id"])
        if k not in best or o < best[k][0]:
            best[k] = (o, p["response_total_count"])
    return {k: v[1] for k, v in best.items()}


def batch_date_check(pages, rows):
    totals = first_totals(pages)
    per_run = {}
    for r in rows:
        per_run.setdefault((r["run_id"], r["requested_base_date"]), []).append(r["base_date"])
    out = []
    for k, total in totals.items():
        if total is None or total <= 0:
            continue
        ds = per_run.get(k, [])
        dates = sorted({d for d in ds if d is not None})
        if not ds:
            out.append(k + ("empty_batch", "DQ", ()))
        elif len(dates) > 1:
            out.append(k + ("mixed_dates", "DQ", tuple(dates)))
        elif len(dates) == 1 and dates[0] != k[1]:
            out.append(k + ("wrong_date", "DQ", tuple(dates)))
    return out


def item_count_check(pages, items):
    totals = first_totals(pages)
    counts = {}
    for it in items:
        k = (it["run_id"], it["requested_base_date"])
        counts[k] = counts.get(k, 0) + 1
    out = []
    for k in runs_of(pages):
        if k not in totals:
            out.append(k + ("no_pages", "DQ", None, 0))
        elif totals[k] != counts.get(k, 0):
            out.append(k + ("item_count", "PG", totals[k], counts.get(k, 0)))
    return out


def _int_of(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v == int(v) else None
    if isinstance(v, str):
        return parse_bigint(v)
    return None


def raw_page_checks(pages):
    out = []
    for p in success_pages(pages):
        rules = []
        if any(p[c] is None for c in ("response_id", "run_id", "requested_base_date", "page_no",
                                      "response_total_count", "returned_item_count", "payload")):
            rules.append("missing_field")
        if p["page_no"] is not None and p["page_no"] <= 0:
            rules.append("page_no")
        if p["response_total_count"] is not None and p["response_total_count"] < 0:
            rules.append("total_count")
        if p["returned_item_count"] is not None and p["returned_item_count"] < 0:
            rules.append("returned_count")
        obj, ok = load(p["payload"])
        resp = obj.get("response") if ok and isinstance(obj, dict) else None
        header = resp.get("header") if isinstance(resp, dict) else None
        body = resp.get("body") if isinstance(resp, dict) else None
        if not (ok and isinstance(obj, dict) and header is not None and body is not None):
            rules.append("structure")
        else:
            rc = header.get("resultCode") if isinstance(header, dict) else None
            if rc != "00":
                rules.append("result_code")
            items = body.get("items") if isinstance(body, dict) else None
            item = items.get("item") if isinstance(items, dict) else None

            def bad(x):
                return isinstance(x, (bool, int, float)) or (isinstance(x, str) and x != "")

            if bad(items) or bad(item):
                rules.append("item_shape")
            if p["returned_item_count"] is not None and len(items_of(obj)) != p["returned_item_count"]:
                rules.append("item_count")
            if isinstance(body, dict) and "pageNo" in body:
                if _int_of(body["pageNo"]) is None or _int_of(body["pageNo"]) != p["page_no"]:
                    rules.append("page_no_mismatch")
            if isinstance(body, dict) and "totalCount" in body:
                if _int_of(body["totalCount"]) is None or _int_of(body["totalCount"]) != p["response_total_count"]:
                    rules.append("total_mismatch")
        for r in rules:
            out.append((p["response_id"], p["run_id"], p["requested_base_date"], p["page_no"], r, "DQ"))
    return out


def raw_batch_checks(pages):
    sp = success_pages(pages)
    out = []
    for k in runs_of(pages):
        ps = [p for p in sp if (p["run_id"], p["requested_base_date"]) == k]
        if not ps:
            out.append(k + ("empty_batch", "DQ"))
            continue
        totals = {p["response_total_count"] for p in ps if p["response_total_count"] is not None}
        if len(totals) > 1:
            out.append(k + ("total_differs", "PG"))
        nums = [p["page_no"] for p in ps]
        if None in nums or sorted(nums) != list(range(1, len(nums) + 1)):
            out.append(k + ("page_sequence", "PG"))
        if len(totals) == 1:
            s = sum(p["returned_item_count"] or 0 for p in ps)
            if s != next(iter(totals)):
                out.append(k + ("item_sum", "PG"))
    return out


def raw_quality_report(pages):
    pv, bv = raw_page_checks(pages), raw_batch_checks(pages)
    out = []
    for k in runs_of(pages):
        prs = [v[4] for v in pv if (v[1], v[2]) == k]
        brs = [v[2] for v in bv if (v[0], v[1]) == k]
        n = len(prs) + len(brs)
        if not n:
            out.append(k + ("valid", None, 0, ()))
            continue
        if prs:
            cls = "DQ"
        else:
            first = min(brs, key=BATCH_RULES.index)
            cls = "DQ" if first == "empty_batch" else "PG"
        out.append(k + ("invalid", cls, n, tuple(sorted(set(prs + brs)))))
    return out


def transform_runs(pages):
    items = explode_items(pages)
    rows = typed(items)
    totals = first_totals(pages)
    checks = [
        ("cast_failures", {(c[2], c[3]): "DQ" for c in cast_failures(items)}),
        ("item_count_check", {(c[0], c[1]): c[3] for c in item_count_check(pages, items)}),
        ("required_fields", {(c[0], c[1]): "DQ" for c in required_fields(rows)}),
        ("duplicate_keys", {(c[0], c[1]): "PG" for c in duplicate_keys(rows)}),
        ("value_ranges", {(c[0], c[1]): "DQ" for c in value_ranges(rows)}),
        ("batch_date_check", {(c[0], c[1]): "DQ" for c in batch_date_check(pages, rows)}),
        ("code_formats", {(c[0], c[1]): "DQ" for c in code_formats(rows)}),
    ]
    counts = {}
    for it in items:
        k = (it["run_id"], it["requested_base_date"])
        counts[k] = counts.get(k, 0) + 1
    out = []
    for k in runs_of(pages):
        raw_items = totals.get(k) or 0
        hit = next(((name, found[k]) for name, found in checks if k in found), None)
        if hit:
            status = "invalid"
        elif raw_items == 0:
            status = "empty"
        else:
            status = "valid"
        out.append(k + (status, hit[0] if hit else None, hit[1] if hit else None, raw_items, counts.get(k, 0)))
    return out


def publish_outcomes(pages):
    """Per run: status, error_class and counts, as a publish of every run decides them."""
    report = {(r[0], r[1]): r for r in raw_quality_report(pages)}
    tr = {(r[0], r[1]): r for r in transform_runs(pages)}
    out = []
    for k in runs_of(pages):
        rq, t = report[k], tr[k]
        if rq[2] == "invalid":
            status, cls = "failed", rq[3]
        elif t[2] == "invalid":
            status, cls = "failed", t[4]
        elif t[5] == 0:
            status, cls = "skipped_empty_source", None
        else:
            status, cls = "published", None
        n = t[6] if status == "published" else 0
        out.append(k + (status, cls, n, n))
    return out


def preview(body):
    flat = " ".join((body or "").split())
    return flat[:200] + "..." if len(flat) > 200 else flat


def triage(row):
    """Outcome and result code of one recorded response."""
    if row["timed_out"]:
        return "timeout", None
    obj, ok = load(row["body"]) if row["body"] not in (None, "") else (None, False)
    code = None
    if ok:
        resp = obj.get("response") if isinstance(obj, dict) else None
        header = resp.get("header") if isinstance(resp, dict) else None
        if isinstance(header, dict) and "resultCode" in header and header["resultCode"] is not None:
            code = json_text(header["resultCode"])
    status = row["http_status"]
    if status is not None and 400 <= status <= 599:
        return "http_error", code
    if not ok:
        return "non_json", None
    resp = obj.get("response") if isinstance(obj, dict) else None
    header = resp.get("header") if isinstance(resp, dict) else None
    rc = header.get("resultCode") if isinstance(header, dict) else None
    if rc != "00":
        return "api_error", code
    return "ok", code


def response_triage(log):
    out = []
    for r in log:
        outcome, code = triage(r)
        out.append((r["request_id"], r["run_id"], r["base_date"], r["page_no"], outcome, r["http_status"], code,
                    preview(r["body"]) if outcome == "non_json" else None))
    return out


def envelope(r):
    obj, _ = load(r["body"])
    body = obj["response"].get("body") if isinstance(obj.get("response"), dict) else None
    total = _int_of(body.get("totalCount")) if isinstance(body, dict) and "totalCount" in body else None
    header = obj["response"]["header"]
    return {
        "run_id": r["run_id"], "requested_base_date": r["base_date"], "page_no": r["page_no"],
        "requested_num_of_rows": r["num_of_rows"], "response_total_count": total,
        "returned_item_count": len(items_of(obj)), "http_status": r["http_status"],
        "result_code": json_text(header.get("resultCode")), "result_message": json_text(header.get("resultMsg")),
        "payload": r["body"], "response_id": (r["run_id"], r["base_date"], r["page_no"]),
    }


def raw_envelope(log):
    cols = ["run_id", "requested_base_date", "page_no", "requested_num_of_rows", "response_total_count",
            "returned_item_count", "http_status", "result_code", "result_message", "payload"]
    return [tuple(envelope(r)[c] for c in cols) for r in log if triage(r)[0] == "ok"]


def ingest_runs(log):
    """Receipt per run: kept only when all responses are ok, no Raw rule
    breaks and the pages are exactly 1..planned."""
    runs = {}
    for r in log:
        runs.setdefault(r["run_id"], []).append(r)
    out = []
    for run_id, rows in runs.items():
        base_date = min(r["base_date"] for r in rows)
        failing = sorted((r["page_no"], r["request_id"], triage(r)[0]) for r in rows if triage(r)[0] != "ok")
        failure = failing[0][2] if failing else None
        pages = []
        if failure is None:
            for r in rows:
                e = envelope(r)
                e["response_id"] = hash(e["response_id"])
                pages.append(e)
            pv = raw_page_checks(pages)
            if pv:
                failure = min((v[4] for v in pv), key=PAGE_RULES.index)
            else:
                bv = raw_batch_checks(pages)
                if bv:
                    failure = min((v[2] for v in bv), key=BATCH_RULES.index)
                else:
                    first = [p for p in pages if p["page_no"] == 1]
                    total = first[0]["response_total_count"] if first else None
                    size = first[0]["requested_num_of_rows"] if first else None
                    if total is None or not size or size <= 0:
                        failure = "incomplete"
                    else:
                        n = max(1, -(-total // size))
                        if sorted(p["page_no"] for p in pages) != list(range(1, n + 1)):
                            failure = "incomplete"
        if failure is None:
            total = [p for p in pages if p["page_no"] == 1][0]["response_total_count"]
            out.append((run_id, base_date, "kept", None, len(pages), total))
        else:
            out.append((run_id, base_date, "failed", failure, 0, 0))
    return out


def latest_run_per_date(pages):
    best = {}
    for p in pages:
        d = p["requested_base_date"]
        o = (p["collected_at"], p["run_id"])
        if d not in best or o > best[d]:
            best[d] = o
    return {d: o[1] for d, o in best.items()}


def skip_empty_source(pages):
    totals = first_totals(pages)
    valid = {(r[0], r[1]) for r in raw_quality_report(pages) if r[2] == "valid"}
    return [k + ("skipped_empty_source", 0, 0) for k in valid if totals.get(k) == 0]


def recollect_dates(pages):
    pv = {(v[1], v[2]) for v in raw_page_checks(pages)}
    bv = {(v[0], v[1]) for v in raw_batch_checks(pages)}
    tr = {(r[0], r[1]): r for r in transform_runs(pages)}
    outcomes = {(r[0], r[1]): r for r in publish_outcomes(pages)}
    out = []
    for d, run in latest_run_per_date(pages).items():
        k = (run, d)
        if outcomes[k][3] != "PG":
            continue
        check = "raw_page_checks" if k in pv else "raw_batch_checks" if k in bv else tr[k][3]
        out.append((d, run, check))
    return out


def valid_runs(pages):
    return {(r[0], r[1]) for r in transform_runs(pages) if r[2] == "valid"}


def staging_load_check(pages, stock):
    rows = typed(explode_items(pages))
    out = []
    for k in valid_runs(pages):
        stored = [s for s in stock if s["base_date"] == k[1]]
        if not stored:
            continue
        batch = [r for r in rows if (r["run_id"], r["requested_base_date"]) == k]
        checks = [
            ("row_count", len(batch), len(stored)),
            ("unique_isin", len(stored), len({s["isin_code"] for s in stored})),
            ("source_count", len({b["source_response_id"] for b in batch}), len({s["source_response_id"] for s in stored})),
        ]
        out += [k + (rule, e, a, "DQ") for rule, e, a in checks if e != a]
    return out


def staging_load(pages):
    rows = typed(explode_items(pages))
    out = []
    for r in transform_runs(pages):
        if r[2] == "valid":
            out.append((r[0], r[1], sum(1 for x in rows if (x["run_id"], x["requested_base_date"]) == (r[0], r[1]))))
        elif r[2] == "empty":
            out.append((r[0], r[1], 0))
    return out


STAGING_COLS = ["source_response_id", "base_date", "short_code", "isin_code", "item_name", "market_category",
                "close_price", "price_change", "change_rate", "open_price", "high_price", "low_price",
                "trading_volume", "trading_value", "listed_share_count", "market_cap"]


def snapshot_replace(pages, stock):
    valid = valid_runs(pages)
    order = {}
    for p in pages:
        k = (p["run_id"], p["requested_base_date"])
        if k in valid:
            o = (p["collected_at"], p["run_id"])
            order[k] = max(order.get(k, o), o)
    picked = {}
    for k, o in order.items():
        if k[1] not in picked or o > order[picked[k[1]]]:
            picked[k[1]] = k
    rows = typed(explode_items(pages))
    new = [tuple(r[c] for c in STAGING_COLS) for r in rows if (r["run_id"], r["requested_base_date"]) in set(picked.values())]
    replaced = {n[1] for n in new}
    old = [tuple(s[c] for c in STAGING_COLS) for s in stock if s["base_date"] not in replaced]
    return old + new


def backfill(requests, pages):
    outcomes = {(r[0], r[1]): r[2] for r in publish_outcomes(pages)}
    latest = latest_run_per_date(pages)
    out = []
    for q in requests:
        if q["base_date"] is None or q["end_date"] is None:
            continue
        if q["end_date"] < q["base_date"]:
            out.append((q["request_id"], None, "rejected"))
            continue
        d, failed = q["base_date"], False
        while d <= q["end_date"]:
            if failed:
                status = "not_run"
            else:
                run = latest.get(d)
                status = outcomes.get((run, d), "failed") if run else "failed"
                failed = status == "failed"
            out.append((q["request_id"], d, status))
            d += dt.timedelta(days=1)
    return out


def verify_snapshot(pages):
    outs = publish_outcomes(pages)
    first_seen = {}
    for p in pages:
        k = (p["run_id"], p["requested_base_date"])
        first_seen[k] = min(first_seen.get(k, p["collected_at"]), p["collected_at"])
    winner = {}
    for r in outs:
        if r[2] == "published":
            k = (r[0], r[1])
            o = (first_seen[k], r[0])
            if r[1] not in winner or o > winner[r[1]]:
                winner[r[1]] = o
    res = []
    for r in outs:
        if r[2] == "skipped_empty_source":
            res.append((r[0], r[1], r[2], "skipped_empty_source", None))
        elif r[2] == "published" and winner[r[1]][1] == r[0]:
            res.append((r[0], r[1], r[2], "verified", 0))
        else:
            res.append((r[0], r[1], r[2], None, None))
    return res


def backfill_ranges(pages, stock, mart):
    outcomes = {(r[0], r[1]): r for r in publish_outcomes(pages)}
    latest = latest_run_per_date(pages)
    sources, published = {(s["base_date"], s["source_response_id"]) for s in stock}, {m["base_date"] for m in mart}
    staged = {d for d, _ in sources}
    own = {}
    for p in pages:
        own.setdefault((p["run_id"], p["requested_base_date"]), set()).add(p["response_id"])
    known = {*staged, *published, *latest}
    ranges, day = [], min(known)
    while day <= max(known):
        action = None
        if day not in latest:
            action = None if day in staged and day in published else "collect"
        else:
            run = outcomes[latest[day], day]
            loaded = any((day, i) in sources for i in own[latest[day], day])
            if run[2] == "failed":
                action = "collect" if run[3] == "PG" else "inspect"
            elif run[2] == "published" and not (loaded and day in published):
                action = "publish"
        before = ranges[-1] if ranges else None
        if action and before and before[2] == action and before[1] == day - dt.timedelta(days=1):
            before[1], before[3] = day, before[3] + 1
        elif action:
            ranges.append([day, day, action, 1])
        day += dt.timedelta(days=1)
    return [tuple(r) for r in ranges]
