"""Account requests: request files -> validated requests -> keyed request log
-> decoded requests with their cutoff times.

A request ``{"login": ..., "interval": ...}`` asks for one account's commits
over a lookback interval. Request files are JSON Lines written by people, so
every step keeps what it cannot read in a separate rejects DataFrame instead of
failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitpulse.functions.intervals import DEFAULT_AS_OF, request_cutoff
from commitpulse.functions.json import JsonDoc, with_parsed_json


def _parsed_lines(request_lines: DataFrame) -> DataFrame:
    doc = JsonDoc(F.col("line"))
    return with_parsed_json(request_lines, "line").select(
        "line_id", "file_name", "line_no", "line",
        doc.is_object.alias("_is_object"),
        doc.string("$.login").alias("login"),
        doc.string("$.interval").alias("interval"),
    )


def scan_account_file(request_lines: DataFrame) -> DataFrame:
    """Lines that are exactly one strict JSON object, with the string values of
    their ``login`` and ``interval`` fields (NULL when absent or not a string).

    Columns: line_id, login, interval."""
    return (_parsed_lines(request_lines)
            .where(F.col("_is_object"))
            .select("line_id", "login", "interval"))


def account_file_rejects(request_lines: DataFrame) -> DataFrame:
    """Lines ``scan_account_file`` cannot read as a request object, unchanged,
    for a quarantine. Columns: line_id, file_name, line_no, line."""
    return (_parsed_lines(request_lines)
            .where(~F.col("_is_object"))
            .select("line_id", "file_name", "line_no", "line"))


def _is_present(c) -> F.Column:
    return c.isNotNull() & (F.length(c) > 0)


def valid_requests(scanned: DataFrame) -> DataFrame:
    """Scanned requests whose login and interval are both non-empty strings.
    Nothing is trimmed; other fields are already gone. Columns: line_id, login,
    interval."""
    return (scanned.where(_is_present(F.col("login")) & _is_present(F.col("interval")))
            .select("line_id", "login", "interval"))


def valid_request_lines(request_lines: DataFrame) -> DataFrame:
    """Valid requests with the file and line they came from, in one pass.
    Columns: line_id, file_name, line_no, login, interval."""
    return (_parsed_lines(request_lines)
            .where(F.col("_is_object") & _is_present(F.col("login"))
                   & _is_present(F.col("interval")))
            .select("line_id", "file_name", "line_no", "login", "interval"))


def request_message(login, interval) -> F.Column:
    """JSON text of the request object, login first, then interval."""
    return F.to_json(F.struct(login.alias("login"), interval.alias("interval")))


def publish_requests(valid: DataFrame) -> DataFrame:
    """Keyed log records for valid requests: key = login, value = the JSON
    request object. Columns: line_id, key, value."""
    return valid.select(
        "line_id",
        F.col("login").alias("key"),
        request_message(F.col("login"), F.col("interval")).alias("value"),
    )


def _decoded_log(request_log: DataFrame) -> DataFrame:
    doc = JsonDoc(F.col("value"))
    return with_parsed_json(request_log, "value").select(
        "seq", "key", "value", "log_time",
        doc.is_object.alias("_is_object"),
        doc.string("$.login").alias("login"),
        doc.string("$.interval").alias("interval"),
    )


def decode_requests(request_log: DataFrame) -> DataFrame:
    """Request log records whose value is one strict JSON object, typed.
    login and interval come from the message, never from the record key.

    Columns: seq, key, login, interval, log_time."""
    return (_decoded_log(request_log)
            .where(F.col("_is_object"))
            .select("seq", "key", "login", "interval", "log_time"))


def request_decode_rejects(request_log: DataFrame) -> DataFrame:
    """Records ``decode_requests`` drops: reason 'empty' for a NULL value,
    'malformed' for anything that is not one JSON object.

    Columns: seq, key, value, reason."""
    return (_decoded_log(request_log)
            .where(~F.col("_is_object"))
            .select("seq", "key", "value",
                    F.when(F.col("value").isNull(), F.lit("empty"))
                    .otherwise(F.lit("malformed")).alias("reason")))


def request_cutoffs(decoded: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Decoded requests with a non-empty login and a valid interval, with their
    cutoff ``as_of - interval``. Columns: seq, login, interval, cutoff."""
    cutoff = request_cutoff(F.col("interval"), as_of)
    return (decoded.select("seq", "login", "interval", cutoff.alias("cutoff"))
            .where(_is_present(F.col("login")) & F.col("cutoff").isNotNull()))


def request_file_summary(request_lines: DataFrame,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per request file: lines, rejected, incomplete, bad_interval, accepted.

    One pass over the lines; every line lands in exactly one of the four
    outcome counts."""
    p = _parsed_lines(request_lines)
    complete = _is_present(F.col("login")) & _is_present(F.col("interval"))
    good_interval = request_cutoff(F.col("interval"), as_of).isNotNull()
    outcome = (F.when(~F.col("_is_object"), F.lit("rejected"))
               .when(~complete, F.lit("incomplete"))
               .when(~good_interval, F.lit("bad_interval"))
               .otherwise(F.lit("accepted")))
    counted = p.select("file_name", outcome.alias("outcome"))

    def n(name: str) -> F.Column:
        return F.count(F.when(F.col("outcome") == name, True)).alias(name)

    return counted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n("rejected"), n("incomplete"), n("bad_interval"), n("accepted"),
    )
