"""Batch jobs that write data: the load job, its monthly variants, exports and table maintenance."""
