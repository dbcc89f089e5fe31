"""Reports, quarantines, rollups, weekly replays and the payment-delay model, as DataFrame functions."""
