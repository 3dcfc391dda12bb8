"""The extract step: fetch the next load's pages from the live endpoint into the landing table."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame

from civicline.analytics.load_audits import load_summary
from civicline.plans.load_log import INCREMENTAL, IncompleteExtractError, LoadScope
from civicline.plans.warehouse import Warehouse
from civicline.sources.api import Endpoint, fetch_pages


def land_pages(
    warehouse: Warehouse,
    endpoint: Endpoint,
    started_at: datetime,
    scope: LoadScope = INCREMENTAL,
) -> DataFrame:
    """Land the pages for the load defined by `started_at` and `scope`, and return them as stored.

    The load is logged as landed, which does not advance the cursor. Failed API calls are landed
    too, for auditing. Each attempt writes and returns its own pages.
    """
    load = warehouse.load_log.plan(started_at, scope)
    with warehouse.load_log.attempt(load):
        responses = fetch_pages(
            warehouse.spark, endpoint, load.started_at, load.reads_after, scope.end
        )
        attempt_id = uuid.uuid4().hex
        warehouse.landing.append(responses, tag=attempt_id)
        pages = warehouse.landing.read(tag=attempt_id)
        if not load_summary(pages).filter("status = 'failed'").isEmpty():
            raise IncompleteExtractError(
                f"load {load.load_id} has pages that kept failing"
            )
        warehouse.load_log.record(load, "landed")
    return pages
