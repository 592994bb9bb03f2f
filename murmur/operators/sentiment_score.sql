-- Score of each distinct non-null raw message.
${sentiment_scores(raw_messages)}
