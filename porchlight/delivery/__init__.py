"""Batch delivery from the executors to a message provider through a user-supplied client."""
