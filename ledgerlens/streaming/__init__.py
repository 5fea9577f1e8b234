"""Structured Streaming jobs that keep the gate, velocity and score tables current
as transaction files arrive."""

__all__ = []
