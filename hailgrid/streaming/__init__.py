"""Streaming jobs that incrementally update their result tables as files arrive.

None of them uses a watermark. A watermark drops rows depending on file arrival order, whereas these
results are independent of ordering and batching. Lateness is determined from each delivery's own
fields, and time-based state is stored in the day partitions of the result tables, where it adds no
processing cost unless a delivery affects it.
"""
