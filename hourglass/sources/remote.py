"""Remote calls made from Python tasks: HTTP GET and JSON-RPC POST with retries.

Only the Python standard library and pandas are used here, so this module is
shipped by value to executors. A transport takes one request record and returns
``(status, body, error)``; tests pass an in-process fake.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd

Transport = Callable[[dict], tuple]


def http_transport(timeout_sec: float = 30.0) -> Transport:
    """GET ``url`` when ``payload`` is null, else POST ``payload`` as JSON."""
    def call(rec: dict) -> tuple:
        data = rec.get("payload")
        req = urllib.request.Request(
            rec["url"], data=None if data is None else str(data).encode(),
            headers={"Content-Type": "application/json"}, method="GET" if data is None else "POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout_sec) as resp:
                return resp.status, resp.read().decode(), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"HTTP {e.code}"
        except Exception as e:  # network failures become error rows, not task failures
            return None, None, f"{type(e).__name__}: {e}"
    return call


def retryable(status) -> bool:
    return status is None or status == 429 or status >= 500


def fetch_batches(batches: Iterator[pd.DataFrame], transport: Transport, attempts: int,
                  pause_sec: float) -> Iterator[pd.DataFrame]:
    """Call every request of every batch, retrying server errors; one reply row per request."""
    for pdf in batches:
        bodies, errors, tries, stamps = [], [], [], []
        for rec in pdf.to_dict("records"):
            body, err, k = None, None, 0
            while k < attempts:
                k += 1
                status, body, err = transport(rec)
                if not retryable(status):
                    break
                body = None
                if k < attempts:
                    time.sleep(pause_sec)
            if pause_sec:
                time.sleep(pause_sec)
            bodies.append(body)
            errors.append(err)
            tries.append(k)
            stamps.append(dt.datetime.now(dt.timezone.utc))
        out = pdf.copy()
        out["body"], out["error"], out["attempts"], out["fetched_at"] = bodies, errors, tries, stamps
        out["attempts"] = out["attempts"].astype("int32")
        yield out


def rpc_payload(method: str, params: list) -> str:
    return json.dumps({"jsonrpc": "2.0", "method": method, "params": params, "id": 1})
