"""The tracked collections and the event topics of the ledger jobs."""

from __future__ import annotations

import hashlib

from quarry.functions.hexcodec import ZERO_ADDRESS

# Tracked collections: A (the ships) and B.
COLLECTION_A = "0x4eb49e0d62e046daf40e271ee0b2665c165dd3de"
COLLECTION_B = "0x59df4e380ded4d6dc37dcd9b046e6203dcd23b0c"

# The multi-token collection, of whose tokens an account can hold many.
MULTI_TOKEN_COLLECTION = "0xdcfd240633857ed640e30c2d1a1f4eda7abaf7fb"

# Custody accounts per collection: a token sent to one of them still belongs
# to the sender.
CUSTODIANS = {
    COLLECTION_A: ["0xcadf59df58207213396a7ad271aec04af93f4037",
                   "0x75156e23337b035aaf60f178f230e439242cf73c",
                   "0xd60afb8cba641fc959c87c851dd99f7487c2f3a1"],
    COLLECTION_B: ["0x95e0c9c3b7bf90cd1c48451ca6c74871e0c9c926",
                   "0x573562370d5977810f7fa064eee1b21e0530168f"],
}


def event_topic(signature: str) -> str:
    """topic0 of an event: '0x' + lower-case hex SHA-256 of its signature text."""
    return "0x" + hashlib.sha256(signature.encode()).hexdigest()


TRANSFER_TOPIC = event_topic("Transfer(address,address,uint256)")
APPROVAL_TOPIC = event_topic("Approval(address,address,uint256)")
APPROVAL_FOR_ALL_TOPIC = event_topic("ApprovalForAll(address,address,bool)")
TRANSFER_SINGLE_TOPIC = event_topic("TransferSingle(address,address,address,uint256,uint256)")
TRANSFER_BATCH_TOPIC = event_topic("TransferBatch(address,address,address,uint256[],uint256[])")
URI_TOPIC = event_topic("URI(string,uint256)")

__all__ = ["COLLECTION_A", "COLLECTION_B", "CUSTODIANS", "ZERO_ADDRESS", "TRANSFER_TOPIC",
           "APPROVAL_TOPIC", "APPROVAL_FOR_ALL_TOPIC", "MULTI_TOKEN_COLLECTION", "TRANSFER_SINGLE_TOPIC",
           "TRANSFER_BATCH_TOPIC", "URI_TOPIC", "event_topic"]
