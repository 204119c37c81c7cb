-- Every message that yields no snapshot rows, with its reason and bytes.
SELECT "partition", "offset", outcome, value FROM message_outcomes WHERE outcome <> 'ok'
