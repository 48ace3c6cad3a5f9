"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Records can arrive months late and must not be dropped, so there is no watermark, and Spark's state
store would have to retain every order indefinitely. The target table holds the state instead: each
micro-batch writes only the affected keys, and writes are idempotent so replays are safe on restart.
"""
