"""Engagement dashboard metrics, computed from the marts on the cluster."""
