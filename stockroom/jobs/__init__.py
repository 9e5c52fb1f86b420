"""Runnable jobs: each takes a session and the folder of raw extracts.

A job reads the extracts it needs, builds its table with the plans in
``stockroom.plans``, stores it where the job's duty is to store, and returns the
result as a DataFrame.
"""
