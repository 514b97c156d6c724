"""Attribution, return on ad spend, segments, audiences and basket analysis."""
