"""The streaming detector, finite and restarted runs, and batch forms of watermark rules."""
