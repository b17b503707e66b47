"""Incremental processing: shipment streams, order-line merges and product totals."""

from supplylens.streaming.merge import OrderLineTarget, merge_batches, merge_sales_order_batches
from supplylens.streaming.milestones import milestone_aggregate, run_event_stream, run_milestone_stream, stream_shipment_milestones
from supplylens.streaming.stalled import delivery_times, stalled_shipments, stream_stalled_shipments
from supplylens.streaming.totals import ProductTotals

__all__ = [
    "OrderLineTarget",
    "ProductTotals",
    "delivery_times",
    "merge_batches",
    "merge_sales_order_batches",
    "milestone_aggregate",
    "run_event_stream",
    "run_milestone_stream",
    "stalled_shipments",
    "stream_shipment_milestones",
    "stream_stalled_shipments",
]
