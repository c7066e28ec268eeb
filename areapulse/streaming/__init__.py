"""Structured Streaming jobs that process their input incrementally.

Each job starts a query and returns it. With an ``interval`` the query keeps running; without one
it processes the data available since its checkpoint and stops. The corresponding ``run_`` function
streams a data directory's current contents into scratch storage and returns the resulting table.
"""
