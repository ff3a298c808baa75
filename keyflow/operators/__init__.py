"""Transformations over message envelopes, order bodies, landing lines and progress logs."""
