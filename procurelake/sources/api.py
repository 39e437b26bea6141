"""Fetching API pages as a Spark operator.

``fetch_pages`` turns a request table (``dataset, file_name, url`` plus any
columns a transport needs) into stored attempt rows: one envelope per request
with the URL, the extraction time and the status, exactly as the lake keeps
them.  Requests run inside Spark tasks, dealt out so that no feed gets more
requests at once than its own limit.

A transport is a picklable callable ``transport(task: dict) -> (http_status,
body_text, error_name)``; ``http_transport`` is the real one.  Task-side code
here imports only the standard library and pandas, so executors need nothing
from this package installed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPT_SCHEMA = "dataset string, file_name string, fetched_at timestamp_ntz, content string, http_status int"


@dataclass(frozen=True)
class RetryPolicy:
    """How a feed retries and what it stores on failure.

    ``waits[i]`` is slept after failed attempt ``i``; ``rate_limit_waits[i]``
    instead after an HTTP 429.  ``failure_status`` may contain ``{code}``
    (HTTP status or error name).  ``failure_body`` is the JSON stored as
    ``respostas`` on failure; with ``store_failures`` false nothing is stored.
    ``require_result`` treats a 200 body without ``resultado`` as a failure.
    """

    attempts: int = 1
    waits: tuple[float, ...] = ()
    rate_limit_waits: tuple[float, ...] = ()
    failure_status: str = "FALHA"
    failure_body: str = "null"
    store_failures: bool = True
    require_result: bool = False
    day_first_time: bool = False
    contract_shapes: bool = False


# Retry behaviour of each lake folder's feed.
FEED_POLICIES: dict[str, RetryPolicy] = {
    "temp_atas_arp": RetryPolicy(attempts=1, failure_status="FALHA: {code}", failure_body="{}"),
    "temp_atas_itens_id": RetryPolicy(attempts=3, waits=(5, 5, 5), rate_limit_waits=(10, 20, 30),
                                      failure_status="FALHA: {code}"),
    "temp_atas_saldos_id": RetryPolicy(attempts=3, waits=(5, 5, 5), rate_limit_waits=(10, 20, 30),
                                       failure_status="FALHA: {code}"),
    "temp_atas_unidades_id": RetryPolicy(attempts=3, waits=(5, 5, 5), rate_limit_waits=(10, 20, 30),
                                         failure_status="FALHA: {code}"),
    "temp_compras_legado": RetryPolicy(attempts=2, waits=(2, 4), require_result=True),
    "temp_compras_14133": RetryPolicy(attempts=2, waits=(2, 4), require_result=True),
    "temp_itens_legado_id": RetryPolicy(attempts=3, waits=(2, 2, 2), rate_limit_waits=(17, 32, 47),
                                        failure_status="ERRO_{code}"),
    "temp_itens_14133_id": RetryPolicy(attempts=3, waits=(2, 2, 2), rate_limit_waits=(17, 32, 47),
                                       failure_status="ERRO_{code}"),
    "temp_itens_natureza_despesa": RetryPolicy(attempts=3, waits=(4, 12, 36), store_failures=False),
    "temp_contratos": RetryPolicy(attempts=1, failure_body='{"resultado": []}', day_first_time=True,
                                  contract_shapes=True),
}

# How many requests a feed's API takes at once: lake folder, start of the file name, limit.
FEED_LIMITS = [
    ("temp_atas_arp", "", 10), ("temp_atas_itens_id", "", 3), ("temp_atas_saldos_id", "", 3), ("temp_atas_unidades_id", "", 3),
    ("temp_compras_legado", "", 3), ("temp_compras_14133", "", 2), ("temp_itens_legado_id", "", 3), ("temp_itens_14133_id", "", 3),
    ("temp_itens_natureza_despesa", "", 4), ("temp_contratos", "contratos_uasg_", 5), ("temp_contratos", "", 15),
]


def within_feed_limits(tasks: DataFrame, limits: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Deal requests out so that a feed's lie in no more partitions than it takes
    requests at once; a task sends its requests one after the other.  Feeds without
    a limit of their own share one partition."""
    slot, start = None, 1
    for dataset, prefix, limit in FEED_LIMITS if limits is None else limits:
        own = (F.col("dataset") == dataset) & F.col("file_name").startswith(prefix)
        place = (F.pmod(F.xxhash64("file_name"), F.lit(limit)) + start).cast("int")
        slot = F.when(own, place) if slot is None else slot.when(own, place)
        start += limit
    return tasks.repartitionById(start, F.coalesce(slot, F.lit(0)) if slot is not None else F.lit(0))


def http_transport(timeout: float = 30.0) -> Callable[[dict], tuple]:
    """GET ``task['url']``; returns (status, body text, error name)."""

    def get(task: dict):
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(task["url"], timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, None
        except Exception as exc:
            return None, None, type(exc).__name__

    return get


# Where a contract list may hold its records.
LIST_KEYS = (("data",), ("_embedded", "contratos"))


def contract_records(reply: object, stamp: dict | None, is_list: bool) -> list:
    """The records of a contract reply, each with the fields of ``stamp``.  Only
    lists of contracts are wrapped; officer and item replies are taken as sent."""
    if is_list and isinstance(reply, dict):
        for first, *rest in LIST_KEYS:
            if first in reply:
                reply = reply[first]
                for key in rest:
                    reply = (reply or {}).get(key)
                reply = reply or []
                break
    records = reply if isinstance(reply, list) else [reply]
    return [{**r, **(stamp or {})} if isinstance(r, dict) else r for r in records]


def _fetcher(transport: Callable[[dict], tuple], policies: dict[str, dict], clock: str | None, sleep: bool):
    """Task-side function for ``mapInPandas``."""

    def fetch(batches):
        import datetime as dt
        import json
        import time

        import pandas as pd

        for pdf in batches:
            out = []
            for task in pdf.to_dict("records"):
                policy = policies.get(task["dataset"], policies["__default__"])
                status, body, code = None, None, None
                for i in range(policy["attempts"]):
                    http, text, error = transport(task)
                    code = http if http is not None else error
                    if http == 200 and text is not None:
                        try:
                            parsed = json.loads(text)
                        except ValueError:
                            parsed, code = None, "JSONDecodeError"
                        if parsed is not None and (not policy["require_result"]
                                                   or (isinstance(parsed, dict) and "resultado" in parsed)):
                            status, body = "SUCESSO", parsed
                            break
                    waits = policy["rate_limit_waits"] if http == 429 and policy["rate_limit_waits"] else policy["waits"]
                    if sleep and i + 1 < policy["attempts"] and i < len(waits):
                        time.sleep(waits[i])
                now = dt.datetime.fromisoformat(clock) if clock else dt.datetime.now()
                stamp_text = now.strftime("%d/%m/%Y %H:%M:%S" if policy["day_first_time"] else "%Y-%m-%d %H:%M:%S")
                if status is None:
                    if not policy["store_failures"]:
                        continue
                    status = policy["failure_status"].format(code=code)
                    respostas = json.loads(policy["failure_body"])
                elif policy["contract_shapes"]:
                    stamp = json.loads(task["stamp"]) if task.get("stamp") else None
                    respostas = {"resultado": contract_records(body, stamp, task["file_name"].startswith("contratos_"))}
                else:
                    respostas = body
                envelope = {"metadata": {"url_consultada": task["url"], "data_extracao": stamp_text, "status": status},
                            "respostas": respostas}
                out.append({"dataset": task["dataset"], "file_name": task["file_name"], "fetched_at": now,
                            "content": json.dumps(envelope, ensure_ascii=False, indent=2),
                            "http_status": code if isinstance(code, int) else None})
            yield pd.DataFrame(out, columns=["dataset", "file_name", "fetched_at", "content", "http_status"]).astype(
                {"http_status": "Int32"})

    return fetch


def fetch_pages(tasks: DataFrame, transport: Callable[[dict], tuple], partitions: int | None = None,
                policies: dict[str, RetryPolicy] | None = None, clock: str | None = None,
                sleep: bool = True) -> DataFrame:
    """Fetch every request of ``tasks`` (``dataset, file_name, url`` and
    optional ``stamp``, JSON of fields added to each contract record) and
    return the attempt rows to store.  Each feed keeps to its own limit of parallel
    requests, or all together to ``partitions``.
    The result is not deterministic: write it once and read it back."""
    table = {k: asdict(v) for k, v in (FEED_POLICIES if policies is None else policies).items()}
    table["__default__"] = asdict(RetryPolicy())
    dealt = tasks.repartition(partitions) if partitions else within_feed_limits(tasks)
    return dealt.mapInPandas(_fetcher(transport, table, clock, sleep), ATTEMPT_SCHEMA)
